"""Sources and sinks: input tables, the CSV landing zone and the Parquet warehouse."""
