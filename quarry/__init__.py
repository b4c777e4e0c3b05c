"""quarry: batch analytics for text corpora and taxi-trip records on Apache Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's own
column expressions, so Catalyst can prune columns, push filters into the scan and
keep the work inside whole-stage code generation.  Jobs (``quarry.plans``) add
the reads and writes around them; ``quarry.streaming`` runs the same logic as
Structured Streaming queries.
"""

__version__ = "0.1.0"
