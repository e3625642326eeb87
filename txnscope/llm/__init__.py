"""Preparation of text for language-model training: filters, duplicate search, tokens and packing."""
