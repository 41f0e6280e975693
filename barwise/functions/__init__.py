"""Column-level helpers: encodings, class picks, time of day, rounding, text."""

from barwise.functions.columns import argmax_class, in_session, one_hot, round_half_even, seconds_of_day

__all__ = ["argmax_class", "in_session", "one_hot", "round_half_even", "seconds_of_day"]
