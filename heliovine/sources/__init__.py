"""Readers for input tables and CSV files, and crash-safe storage for results."""
