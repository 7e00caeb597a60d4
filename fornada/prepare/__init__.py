"""Prepare, load and exchange the shops' source data, upstream of the mart."""
