"""Writers for Parquet tables, named files, and exports in JSON, CSV and Parquet."""
