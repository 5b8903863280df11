"""Whole jobs composed from the operators, and one entry function per query."""
