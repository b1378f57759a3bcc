"""Whole jobs composed from the operators: loads, extracts, replays and exports."""
