"""reelhouse: a viewing-history warehouse on Spark.

Viewing exports ``(title, date)`` are landed and loaded incrementally, enriched with
movie-catalogue search responses, and modelled as a star schema (viewing facts, movie and
genre dimensions, a movie-genre bridge). Reports on top of it answer which genres are
watched most, how often viewing happens and which genres draw the most engagement.

Layout:

* ``functions``  column expressions (date parsing, search keys, fact keys, JSON picks)
* ``operators``  DataFrame-to-DataFrame building blocks (filters, joins, enrichment, sketches)
* ``sources``    I/O: CSV landing zone, the Parquet warehouse, input tables
* ``plans``      the star-schema loads, serving view, reports and data-quality checks
* ``streaming``  Structured Streaming jobs (file ingestion, live counts, de-duplication)
* ``jobs``       one entry point per job, taking ``(spark, tables_folder)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
