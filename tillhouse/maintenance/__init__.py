"""Table maintenance: merges, upserts, history, backfills and schema evolution."""
