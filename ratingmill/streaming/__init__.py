"""Structured Streaming jobs that incrementally update tables as review and edit files arrive."""
