"""Preparation of language-model training text: privacy, language, quality, duplicates, packing."""
