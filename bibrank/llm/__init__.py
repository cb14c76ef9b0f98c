"""Operators for cleaning, scoring and mixing language-model training text."""
