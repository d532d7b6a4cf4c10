"""Ingestion, warehousing and analytics of ambulance dispatch records on Apache Spark."""

__version__ = "0.1.0"
