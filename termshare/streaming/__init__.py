"""Structured Streaming jobs: restartable loads that stop when caught up."""
