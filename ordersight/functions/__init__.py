"""Column functions: time parsing, delivery measures, ratios, rounding and display text."""
