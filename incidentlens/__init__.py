"""incidentlens: Spark-native analytics over police incident extracts.

The package turns raw crime extracts (Parquet or CSV, including raw CSV text
lines) into a typed incident table and answers questions over it: busiest
months, incidents by time of day, victim descent in high- and low-income ZIP
codes, and the distance from incidents to their assigned and nearest police
station. Everything is written with the DataFrame and SQL APIs so that
Catalyst plans it and the work stays on the executors.

Layout:

* ``functions`` -- ``Column -> Column`` building blocks (date parsing,
  day periods, descent labels, haversine distance, validity checks).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ranking,
  station lookups, reverse geocoding, de-duplication, profiling).
* ``sources`` -- readers and writers for extracts, lookups and CSV text.
* ``plans`` -- the reports, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest and reports.
"""

__version__ = "0.1.0"
