"""Readers for source tables and delivered files, and writers for tables and score files."""
