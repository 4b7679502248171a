"""Column expressions that define the business terms: revenue, lateness, labels, CSV fields."""
