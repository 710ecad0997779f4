"""Reusable DataFrame operators for reports and jobs."""
