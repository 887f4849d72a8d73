"""Output writers. Existing data is never overwritten or deleted."""
