"""Structured Streaming jobs that consume the feed and incrementally update tables in `Books`."""
