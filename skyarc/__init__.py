"""Flight-route analytics on Spark: store itineraries and run batch queries on their paths."""

__version__ = "0.1.0"
