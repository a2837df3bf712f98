"""Preparing text, web pages and vectors as training data for language models."""
