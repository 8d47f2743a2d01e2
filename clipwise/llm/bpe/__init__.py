"""Byte-level BPE tokenization that deduplicates shared passages to avoid re-encoding them."""
