"""Structured Streaming forms of the jobs: stream sources over landing folders,
keyed state for count windows and count triggers, and sinks that keep an
upserted table current."""
