"""Readers: feed tables, landed files, CSV records, JSON documents and file listings."""
