"""Document quality scoring learned from pairwise preferences."""
