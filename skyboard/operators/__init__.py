"""Operators over feed rows: selection, deduplication, state, numbering and reports."""
