"""Readers and writers for bar, tick, score, fill and sample tables."""
