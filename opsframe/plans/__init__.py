"""The two report suites: fleet maintenance and hospital operations."""
