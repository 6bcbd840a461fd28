"""Structured Streaming jobs that update bars, signals and picks as files arrive."""
