"""Readers of stored tables, pages and archives."""
