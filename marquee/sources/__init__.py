"""Readers and writers: stored tables, CSV, JSON Lines and plain text."""
