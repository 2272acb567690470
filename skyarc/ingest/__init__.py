"""Flight ingestion and store maintenance: validation, loading, auditing, compaction and export."""
