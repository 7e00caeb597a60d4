"""Entity resolution for products and customers with missing or inconsistent keys."""
