"""Load, audit and probabilistically merge product offers with Apache Spark."""

__version__ = "0.1.0"
