"""Preparation of language-model training data: search, cleaning, mixing and packing."""
