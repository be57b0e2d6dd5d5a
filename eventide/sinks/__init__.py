"""Writers: files, partitioned and bucketed tables, compaction, keyed upserts."""
