"""stowage: passenger-manifest cleaning, profiling and modelling on Spark.

The package turns a raw, incomplete passenger table into profiled, imputed,
encoded and scored tables. Everything is a lazy DataFrame transformation:

* ``stowage.functions``  column expressions (totals, key parsing, bands, ...)
* ``stowage.operators``  general ``DataFrame -> DataFrame`` operators that take
  column names as arguments (profiles, group cohesion, fills, encoders, models)
* ``stowage.sources``    readers and writers (manifest tables, raw CSV lines,
  prediction files)
* ``stowage.plans``      the named jobs over the passenger tables, each a
  function of ``(spark, data_dir)`` returning a DataFrame
* ``stowage.streaming``  incremental ingestion of raw CSV lines
"""

__version__ = "0.1.0"
