"""Structured Streaming jobs that keep decade counts and the report current."""
