"""Monthly absence, hours and overtime reports, and related published tables."""
