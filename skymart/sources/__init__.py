"""Sources and sinks: the landing zone of raw snapshots and the Parquet table store."""
