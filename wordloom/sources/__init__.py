"""Readers and writers: corpus folders and tables, text lines, stored models and predictions."""
