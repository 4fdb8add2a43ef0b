"""DataFrame-to-DataFrame operators: statistics, profiles, trends, reviews,
validation, ingest and reports."""
