"""Writers: archive, totals, quarantine and compaction."""
