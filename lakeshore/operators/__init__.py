"""Generic DataFrame operators: deduplication, change-log snapshots, temporal joins,
skew-safe ordered scans, interval merging, sequence analytics, data quality, modelling
and the few that run user Python code."""
