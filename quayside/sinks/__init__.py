"""Writers: append-only ledger and registry stores, curated Parquet and
curated table declarations."""
