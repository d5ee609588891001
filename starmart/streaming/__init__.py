"""Structured Streaming jobs that incrementally update tables between full refreshes."""
