"""Readers and writers: input tables, raw JSON lines, feed-file listings, delimited text."""
