"""Readers for the stored tables and the delivered CSV files."""
