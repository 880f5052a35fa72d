"""Structured Streaming jobs that keep the stored tables current as inputs
land, with exactly-once results across restarts."""
