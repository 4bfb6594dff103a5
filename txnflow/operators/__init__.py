"""Generic operators: deduplication, incremental merge, history, checks and graphs."""
