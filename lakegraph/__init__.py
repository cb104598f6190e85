"""lakegraph: spec-driven layered ingestion, data quality, reconciliation and
relational-to-graph projection on Apache Spark DataFrames."""

__version__ = "0.1.0"
