"""tidemark: Spark-native analytics for a fuel-markets and power-data desk.

The package turns ad-hoc analysis of futures price bars, power
production API responses, user tables and member JSON documents into
reusable DataFrame operators and end-to-end jobs that run on Apache Spark.

Layout:

* ``tidemark.functions``  column expressions (date parsing, JSON checks, names)
* ``tidemark.sources``    readers for tables, files, listings and HTTP fetches
* ``tidemark.operators``  DataFrame -> DataFrame building blocks
* ``tidemark.plans``      end-to-end batch jobs built from the operators
* ``tidemark.streaming``  Structured Streaming versions of the upsert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
