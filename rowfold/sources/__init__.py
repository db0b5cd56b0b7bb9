"""Readers and writers for input tables, stored results, exports, SQL scripts and databases."""
