"""Per-user features and table-level operators."""
