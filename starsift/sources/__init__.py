"""Readers and writers: tables, CSV and JSON files, topics, stores and run records."""
