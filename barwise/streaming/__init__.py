"""Structured Streaming jobs: clean ticks, closed bars, live features, tickets."""
