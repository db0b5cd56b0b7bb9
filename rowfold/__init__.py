"""Set-based analytics and table maintenance on Spark, with exact results even under heavy key skew."""

__version__ = "0.2.0"
