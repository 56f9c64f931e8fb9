"""Batch pipeline from raw listings to the clean table, peer benchmarks, opportunities and marts."""
