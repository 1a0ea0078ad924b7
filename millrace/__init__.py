"""millrace: table preparation, enrichment and history jobs on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``functions``  column expressions (card checksums, distances, text parsing, ages)
* ``sources``    readers and writers (tables, CSV and JSON files, landed feeds)
* ``operators``  reusable table operators (profiling, cleaning, quantiles,
                 nearest-place matching, type-2 history, constraints, sampling)
* ``plans``      end-to-end jobs built from the operators (card fraud, world
                 population, phone preparation, position tracking, user ages,
                 dimensional loads)
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
