"""Writers: history files, the quote topic, the wide store and the relational table."""
