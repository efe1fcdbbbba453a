"""Readers and writers at the edge of the jobs."""
