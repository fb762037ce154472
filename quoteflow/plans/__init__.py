"""Batch jobs: each composes operators into one DataFrame plan over whole tables."""
