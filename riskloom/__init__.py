"""Transaction monitoring, fraud scoring and alert reporting on Apache Spark."""

__version__ = "0.1.0"
