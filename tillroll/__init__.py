"""tillroll: retail invoice analytics on Spark.

Dirty CSV exports go in; a trusted table, a staging table, a sales fact table,
product and customer summaries and a data-quality report come out. Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Subpackages:

- ``functions``: column expressions (text cleaning, number and date parsing,
  rule comparison).
- ``sources``: reading export files, fingerprints, manifests, published tables,
  JDBC export.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, staging,
  analytics, reports, quality checks, check history, sketches).
- ``plans``: jobs that read tables from a folder, chain operators and write
  outputs.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
