"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees."""
