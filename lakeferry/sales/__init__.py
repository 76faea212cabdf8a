"""Internet sales fact table: monthly totals, incremental loads, validation, marts and reports."""
