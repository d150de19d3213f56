"""Sources and sinks: Parquet tables, header CSV releases read as text with raw-header
maps to canonical names, files with drifting headers, and Parquet / CSV publishing."""
