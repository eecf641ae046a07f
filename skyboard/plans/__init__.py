"""End-to-end board and report jobs."""
