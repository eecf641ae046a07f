"""Scans of stored tables, landed files and web pages."""
