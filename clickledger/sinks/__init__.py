"""Writers: keyed and clustered Parquet tables, JSON-lines exports, the topic."""
