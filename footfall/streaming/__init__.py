"""Structured Streaming jobs. Each `start_*` function takes a topic or stream and returns a job."""
