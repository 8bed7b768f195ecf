"""Structured Streaming jobs over the document feed and arriving corpus files."""
