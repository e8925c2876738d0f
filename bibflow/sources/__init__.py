"""Scans: stored tables, landed result pages and storage inventories."""
