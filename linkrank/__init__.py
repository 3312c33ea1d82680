"""linkrank: link-graph extraction and ranking as Spark DataFrame jobs.

The package turns raw N-Triples link dumps into a Parquet edge table, profiles
the graph, ranks pages with unnormalised PageRank (counting or ignoring
repeated links) and maintains the edge table from a live feed of link edits.

Layout:
  sources/    reading and writing dumps, edge tables and tables folders
  functions/  Column expressions (triple parsing, title handling)
  operators/  DataFrame -> DataFrame building blocks (degrees, ranking, ...)
  plans/      whole jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs over the link change feed
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
