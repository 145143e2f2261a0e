"""DataFrame operators: parsing, validation, event-time windows and traffic rollups."""
