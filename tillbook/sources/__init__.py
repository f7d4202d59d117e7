"""Readers and writers for tables, scratch data and text documents."""
