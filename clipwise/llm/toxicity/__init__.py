"""Toxicity detection using fuzzy lexicon matching, with each match weighted by its context."""
