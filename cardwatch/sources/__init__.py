"""Readers and writers for tables, topics and stores."""
