"""Reusable DataFrame operators: parsers, detection and report panels."""
