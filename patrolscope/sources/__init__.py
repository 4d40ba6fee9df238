"""Declared schemas, reading extracts by column name, typing, and result tables."""
