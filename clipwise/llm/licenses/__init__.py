"""Detect license texts and notices by hashing their normalized form."""
