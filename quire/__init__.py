"""Book-catalogue pipelines on Spark.

Landed search-API responses and shop pages are extracted into book messages,
appended to a message log, normalised (with a quarantine for bad messages),
upserted into keyed book tables with last-arrival-wins semantics, and turned
into a metrics snapshot and catalogue reports.  All work is expressed as
DataFrame transformations so that it runs unchanged on a laptop or a cluster.

Subpackages:

* ``quire.functions`` - column expressions (trimming, lenient JSON coercions,
  money formatting) and the small HTML helper run inside Arrow batches.
* ``quire.sources``   - typed table reads, the message log, versioned tables.
* ``quire.operators`` - the DataFrame -> DataFrame building blocks.
* ``quire.plans``     - runnable jobs that read a folder of tables.
* ``quire.streaming`` - Structured Streaming versions of the log consumers.
"""

__version__ = "0.1.0"
