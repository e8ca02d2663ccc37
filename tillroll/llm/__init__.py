"""Preparing text for language-model training: language, duplicates, leaks, mixing, sharding, tokens, scores.

Nothing else in the library imports this subpackage.
"""
