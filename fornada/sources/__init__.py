"""Readers that load the shops' source data with explicit schemas."""
