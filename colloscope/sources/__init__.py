"""Readers and writers: line tables, record files, stop lists, stage tables, reports."""
