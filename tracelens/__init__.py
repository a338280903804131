"""Cluster trace analytics on Spark.

Typed readers for compute-cluster traces (machine, job and task events,
placement constraints, machine attributes and resource-usage samples) and
DataFrame-to-DataFrame analyses of capacity, downtime, job shape, eviction,
requests against usage, load over time and data quality, plus streaming
versions of the continuous ones. Every analysis is built from Spark's own
operators so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
