"""Column functions: calendar arithmetic, safe ratios and bands."""
