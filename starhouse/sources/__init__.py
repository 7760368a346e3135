"""Reading feeds (Parquet tables, CSV files), the bronze load contract and the layer store."""
