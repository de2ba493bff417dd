"""assay: a Spark-native data-quality engine for landed ledger records.

It profiles columns, computes quality metrics, evaluates declarative checks,
keeps a queryable metric history, flags abnormal changes between runs,
routes nested records into per-entity tables and keeps cumulative metrics
across Structured Streaming micro-batches.  Everything is expressed with
DataFrame operations so that Catalyst plans it and Spark distributes it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
