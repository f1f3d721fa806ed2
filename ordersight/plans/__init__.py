"""Query plans: the derived tables, reports, analyses, feed jobs, models and the refresh job."""
