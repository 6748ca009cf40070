"""Sources and sinks: landing CSV files, Parquet lake tables with catalog names, and the warehouse."""
