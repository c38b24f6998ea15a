"""Operators that prepare text as training data for language models."""
