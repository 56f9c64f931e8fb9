"""Data quality: raw data profiling and output table validation."""
