"""Readers and writers: landed tables, the capture CSV and the flow topic."""
