"""Structured Streaming jobs that keep curated tables and their profiles current."""
