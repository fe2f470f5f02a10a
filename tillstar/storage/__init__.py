"""Table storage: a Parquet warehouse, shared scratch space and relational databases."""
