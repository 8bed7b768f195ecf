"""Whole jobs: each reads a folder of tables, runs operators over all of it and returns the result."""
