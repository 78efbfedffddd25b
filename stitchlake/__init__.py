"""stitchlake: customer-data jobs on Spark.

Profiles, experience events, identity links, ingestion batches, dataflow runs,
inlet messages and governance requests are read as DataFrames; every operator
takes and returns DataFrames and keeps its work inside Spark SQL expressions,
joins, aggregates, windows and Structured Streaming.
"""

__version__ = "0.1.0"
