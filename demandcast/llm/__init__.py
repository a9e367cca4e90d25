"""Operators that prepare text and web pages for training language models."""
