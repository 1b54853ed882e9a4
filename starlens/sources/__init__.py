"""Readers and writers: landed tables, JSON and text files, rating files, topics, the catalog."""
