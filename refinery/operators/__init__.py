"""DataFrame-to-DataFrame building blocks: clean, deduplicate, reshape, join, report, merge."""
