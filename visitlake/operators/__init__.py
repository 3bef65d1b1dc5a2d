"""DataFrame-to-DataFrame operators: flatten, validate, deduplicate, upsert."""
