"""tarmac: raw files to curated tables and delay predictions, on Spark.

The package is a set of functions over Spark DataFrames:

* ``tarmac.sources``   readers and writers: delimited text, JSON lines, columnar
  tables, catalog registration, JDBC export.
* ``tarmac.functions`` column expressions: lenient number reading, clock-time
  rounding, keyed hashing, column-name rewriting.
* ``tarmac.operators`` generic table operators: filters, cleansing, size-checked
  dimension joins, one-pass profiles.
* ``tarmac.models``    feature encoding and the random-forest delay model.
* ``tarmac.plans``     the jobs themselves: web-log reports, the flight pipeline,
  file ingestion, scoring.
* ``tarmac.streaming`` Structured Streaming ingestion of a flight feed.

Every job takes its input locations as arguments and returns a DataFrame; jobs
that store tables also take the location to store them.
"""

__version__ = "0.1.0"
