"""Structured Streaming jobs over landing files and prediction documents."""
