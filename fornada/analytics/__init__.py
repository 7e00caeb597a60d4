"""Customer, product and market basket analytics beyond the standard reports."""
