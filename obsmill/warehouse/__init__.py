"""The observation warehouse: loading, compaction, repair and row lookups."""
