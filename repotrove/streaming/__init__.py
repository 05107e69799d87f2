"""Structured Streaming versions of the jobs that follow the fetcher's attempt log and the
search hits as they arrive."""
