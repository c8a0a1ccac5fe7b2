"""Structured Streaming versions of the cleaning job and of three reports."""
