"""kestrel: Spark-native analytics jobs for transit, geography, retail, hospital, review and hockey data.

The package is organised as

* ``sources``   – declared schemas, readers and writers (Parquet, delimited text, GeoJSON);
* ``functions`` – reusable column expressions (geometry, time parsing, quantile scoring, hashing);
* ``operators`` – domain-free DataFrame -> DataFrame building blocks (profiling, windows, sampling,
  spatial join, text scoring, evaluation, model fitting);
* ``plans``     – the end-to-end jobs of each domain, each a function of ``(spark, tables_dir)``;
* ``streaming`` – Structured Streaming versions of the jobs that must run continuously.
"""

__version__ = "0.1.0"
