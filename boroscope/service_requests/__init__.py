"""Service request analytics: volume, resolution time, location and recurrence."""
