"""Writers: Parquet, single-file CSV, and the manifest ledger."""
