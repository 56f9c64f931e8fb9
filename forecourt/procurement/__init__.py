"""Procurement reports for buyers: shortlists, comparables and underpriced flag calibration."""
