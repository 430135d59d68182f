"""Structured Streaming jobs that keep cleaned visits and stays current as
source files arrive."""
