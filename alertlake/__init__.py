"""alertlake: a Spark-native engine for public-safety alert events.

It lands overlapping feed snapshots, merges only unseen alerts into a raw
table, enriches them with local-time and city attributes, checks the data,
publishes a fact table, and answers dashboard and ad-hoc questions over it.
Every step is a function from DataFrames to DataFrames; storage and
parameters stay at the edges.
"""

__all__ = ["config"]
