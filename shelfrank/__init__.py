"""shelfrank: Spark jobs for product-search and related-product recommendation data.

The package curates product catalogs, mines substitute and complement relationships,
prepares assessment material, runs batch BM25 retrieval and scores ranked runs. Every
operator is a function from DataFrames to DataFrames; ``shelfrank.plans`` wires them
into whole jobs that read a folder of Parquet tables.
"""

__all__ = ["session"]
