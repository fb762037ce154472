"""DataFrame-to-DataFrame transformations of quotes, pages and history rows."""
