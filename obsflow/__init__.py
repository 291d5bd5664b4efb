"""obsflow: daily weather observations on Spark.

Batch scoring of a keyed observation store, streaming ingest of delimited
messages with last-write-wins upserts, and the table operations that go with
them, all written as DataFrame transformations and native column expressions.
"""

__version__ = "0.1.0"
