"""I/O for ZIP archives, CSV text, Parquet tables and the shared working folder."""
