"""feedmill: a Spark-native pipeline for feeds of nested JSON posts.

Feed files land in a folder, a loader appends each file whole to a raw table,
a transform flattens pending documents into an insert-only user dimension and
an upserted post table and logs every run, and analytics compute dashboard
figures from the two tables.  Every step is a DataFrame plan that Spark
partitions and shuffles; see README.md for the map of modules.
"""

__version__ = "0.1.0"
