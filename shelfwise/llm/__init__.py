"""Operators that turn a crawl of texts into training data for language models."""
