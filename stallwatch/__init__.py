"""Trust scoring, change-log archiving and warehouse jobs for a classifieds marketplace, on Spark."""

__version__ = "0.1.0"
