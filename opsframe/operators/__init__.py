"""DataFrame-to-DataFrame operators used by the report suites."""
