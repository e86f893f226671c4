"""Column expressions: local time, label calendars and overdue tiers."""
