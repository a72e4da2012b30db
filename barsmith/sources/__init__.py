"""Readers of stored tables and vendor payloads, and the matching writers."""
