"""DataFrame operators: deduplication, ranking, text scoring, extraction, checks."""
