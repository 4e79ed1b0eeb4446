"""Readers for stored tables, raw line tables and log files on disk."""
