"""Operators that prepare text corpora and conversations for training language models."""
