"""Traffic count analytics: volume by location and time, and counter health."""
