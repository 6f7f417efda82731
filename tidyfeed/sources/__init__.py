"""Readers and writers: stored tables, landed CSV and JSON files, the landing manifest."""
