"""storemart: a Spark-native finance pipeline for a multi-store restaurant chain.

It lands raw till, ledger and budget extracts as text, profiles and cleans them,
builds a star schema with a fiscal calendar and point-in-time item costs, checks
and reconciles it, publishes Parquet marts, and computes the chain's reporting
measures (sales, gross profit, EBITDA, budget variance, last-year and
like-for-like growth, store KPIs) as DataFrame operators.
"""

from storemart.config import Settings

__all__ = ["Settings"]
