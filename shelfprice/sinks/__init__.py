"""Writers for published Parquet tables, clean CSV, JSON, landing folders and databases."""
