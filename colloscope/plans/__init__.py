"""Whole jobs composed from the operators: the collocation report and its stages."""
