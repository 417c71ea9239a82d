"""Readers of the raw tables, delivered CSV files and zip archives."""
