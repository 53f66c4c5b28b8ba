"""Reusable DataFrame operators; each takes and returns DataFrames."""
