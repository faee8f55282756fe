"""Operators that prepare text, vectors and URLs for language-model training."""
