"""quoteflow: batch and streaming jobs for daily market quotes on Apache Spark.

The jobs fetch paged price history, merge it into per-symbol history files,
publish history rows as keyed JSON messages, and clean those messages into a
wide (one row per symbol and day) table and a strictly validated relational
table. Every job is a DataFrame plan, so the same code runs on one laptop
core or on a large cluster.
"""

__version__ = "0.1.0"
