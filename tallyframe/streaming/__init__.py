"""Streaming jobs that incrementally update their tables as files arrive."""
