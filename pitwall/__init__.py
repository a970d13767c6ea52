"""Motor-racing ETL pipelines, reports and models on Apache Spark."""

__version__ = "0.1.0"
