"""Whole jobs built from the operators: clean, score, merge and report."""
