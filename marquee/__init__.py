"""marquee: ratings analytics and recommendations for film and book catalogs on Spark.

The package is organised by layer:

* ``marquee.functions`` - column expressions (cleaning, parsing, text cutting).
* ``marquee.sources`` - readers and writers for tables, CSV, JSON Lines and text.
* ``marquee.operators`` - DataFrame-to-DataFrame transformations (validation, statistics,
  catalog work, page extraction, request parsing, factor scoring and ALS models).
* ``marquee.plans`` - end-to-end jobs that take ``(spark, base_dir)``, read the input tables,
  run the operators, persist what the job must persist and return a DataFrame.
* ``marquee.streaming`` - Structured Streaming versions of the ingest and upsert jobs.

Every function leaves the session to the caller and never collects data rows to the driver.
"""

__version__ = "0.1.0"
