"""Row-level column expressions that compute a new value from the values of a single row."""
