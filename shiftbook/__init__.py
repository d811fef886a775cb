"""Load, validate and report employee time and attendance on Apache Spark."""

__version__ = "0.1.0"
