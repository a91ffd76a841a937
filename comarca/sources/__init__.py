"""Readers for the raw tables and for report and delimited files."""
