"""Column expressions shared by parsers, filters and reports."""
