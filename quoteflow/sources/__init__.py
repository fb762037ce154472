"""Readers: the stored tables, the quote topic, history files and the recorded feed."""
