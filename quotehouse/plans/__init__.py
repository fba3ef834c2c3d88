"""Whole jobs composed from operators: loads, history runs and the query catalogue."""
