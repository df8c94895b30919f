"""Structured Streaming versions of the jobs that must stay current as exports arrive."""
