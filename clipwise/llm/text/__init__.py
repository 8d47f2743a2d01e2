"""Shared executor-side utilities for processing text blocks as bytes, words and shingles."""
