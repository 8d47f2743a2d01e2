"""Text scoring with a hashed maximum-entropy language model."""
