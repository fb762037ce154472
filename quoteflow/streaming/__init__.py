"""Structured Streaming jobs over the quote topic and arriving history files.

Every job takes a streaming DataFrame (from ``quoteflow.sources.topic`` or a
file stream), a target, and a caller-given checkpoint folder that holds the
source positions and any operator state, so a stopped job resumes where it
left off.
"""
