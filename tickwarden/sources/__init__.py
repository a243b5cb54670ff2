"""Readers for the raw tables and for the vendor's CSV files."""
