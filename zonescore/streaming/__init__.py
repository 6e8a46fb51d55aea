"""Structured Streaming jobs over tables that land as files."""
