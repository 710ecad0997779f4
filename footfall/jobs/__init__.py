"""Batch jobs that write to topics, tables and text files."""
