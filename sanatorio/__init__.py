"""sanatorio: hospital operations analytics on Spark DataFrames.

Typed loading of the hospital tables, whole-schema integrity audits, the
standard reports, patient billing and admission lookups for every patient at
once, bulk patient registration and streaming ingestion, all written as
DataFrame and Spark SQL jobs.
"""

__version__ = "0.1.0"
