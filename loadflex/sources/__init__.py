"""Readers and writers: raw tables with explicit schemas, curation, files."""
