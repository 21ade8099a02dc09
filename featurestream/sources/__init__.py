"""Readers and writers: landed tables, message topics and the feature log."""
