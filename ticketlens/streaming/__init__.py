"""Structured Streaming jobs: landing status messages, refining the feed, latest status per ticket."""
