"""Readers and writers: raw exports in, typed tables, feature tables, models and run records out."""
