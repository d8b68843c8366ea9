"""Operators the rules are built from: scans, windows, sequences, joins, lateness."""
