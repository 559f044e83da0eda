"""Putting queries to work: the (spark, tables_dir) catalog, text reports and
their sinks, command-line jobs, curated and current-state tables, committed
snapshots and lineage cutting."""
