"""Readers and writers: stored tables, landed CSV text and raw exports."""
