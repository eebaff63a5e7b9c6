"""Readers and parsers for landed lines and typed tables."""
