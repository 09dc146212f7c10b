"""Structured Streaming jobs that incrementally update lake tables as new files arrive."""
