"""Preparing text for language-model training: fingerprints, duplicates, mixing, tokens, scores.

Each module holds one operation on DataFrames and the function that applies it
to a stored table. Nothing else in the library imports this subpackage.
"""
