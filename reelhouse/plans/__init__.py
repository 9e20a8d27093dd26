"""Plans: the star-schema loads, the serving view, reports and data-quality checks."""
