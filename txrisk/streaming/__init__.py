"""Structured Streaming jobs for the request feed, the label feed and the logs."""
