"""Storage layer: scratch tables for intermediate results and releases of final tables."""
