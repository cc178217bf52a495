"""The named queries. Each is a function of (spark, data_dir) returning a DataFrame."""
