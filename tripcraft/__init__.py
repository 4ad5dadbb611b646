"""tripcraft: taxi-trip ELT on Spark.

Ingest monthly trip files, REST feeds and topic messages; stage, deduplicate and
enrich them into a star schema; load tables incrementally; run data-quality
checks; and aggregate event streams in event time.  Every job is a function
from DataFrames (or paths) to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
