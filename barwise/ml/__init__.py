"""Classifiers over look-back sample matrices (MLlib)."""
