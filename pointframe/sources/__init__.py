"""Readers for stored tables and raw line-protocol input."""
