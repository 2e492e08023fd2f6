"""City operations analytics on Spark: service requests, traffic counts and collisions."""

__version__ = "0.1.0"
