"""Output sinks: Parquet tables, keyed stores, time-series stores and the console."""
