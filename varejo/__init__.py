"""varejo: retail sales analytics on Apache Spark.

The package ingests delivered sales, customer and product files, repairs receipt
keys, enriches sales lines from the customer and product masters, reports ids
that do not resolve, computes sales indicators and analytics, and publishes the
results to Parquet, CSV, relational tables and document collections.

Everything is expressed as DataFrame transformations so that Catalyst plans the
work and Spark distributes it; Python runs on executors only where a delivered
file body has to be split into CSV records.
"""

__version__ = "0.1.0"
