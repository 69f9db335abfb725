"""Readers: the input tables, saved HTML files and spreadsheet exports."""
