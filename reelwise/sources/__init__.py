"""Readers and writers for text files, topics, logs, keyed tables, models and reports."""
