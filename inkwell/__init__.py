"""inkwell: catalog analytics and recommendations for a comic catalog, on Spark.

The package turns raw catalog entities (items, chapters, translation groups)
into clean tables, profiles them, mines tag association rules, trains
collaborative-filtering models, embeds items from their tags, finds nearest
neighbours and personalises feeds.  Every operator takes and returns Spark
DataFrames and keeps its core work on the cluster.

Layout:

- ``sources``   readers and writers: declared entity schemas, API responses,
                per-key documents, CSV and vector stores.
- ``functions`` column-level helpers (maps, relationships, vectors, text).
- ``operators`` DataFrame -> DataFrame building blocks.
- ``plans``     end-to-end jobs taking ``(spark, data_dir)``.
- ``streaming`` Structured Streaming jobs for the update and edit streams.
"""

__version__ = "0.1.0"
