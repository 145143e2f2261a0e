"""Column expressions: JSON log records and event time."""
