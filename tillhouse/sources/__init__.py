"""Readers and writers for input tables, raw report formats, directories, the warehouse and databases."""
