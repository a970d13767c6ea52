"""The normalized Parquet warehouse: table definitions, keys and maintenance."""
