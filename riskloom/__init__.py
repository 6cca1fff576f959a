"""riskloom: Spark-native analytics over company risk disclosures.

The package turns landed filing-search responses, fetched listing and index
pages, section-extraction responses, model caches and vendor market files into
a filing catalog, scored sentence tables, novelty and topic features, market
features and walk-forward model and portfolio evaluations.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, windows,
joins and aggregations; Python runs inside tasks only where a batch kernel
(cosine blocks, least squares) is needed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
