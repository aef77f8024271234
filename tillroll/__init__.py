"""Retail export cleaning, validation and reporting on Spark.

The package turns five dirty retail exports (customers, products, orders,
shipments and refunds) into validated tables, data-quality measurements and
a business report, using DataFrame operations that Catalyst can optimise.

Sub-packages:

* ``functions``  column-level rules: missing values, UUID/email/phone checks,
  number and date parsing, text repair and display labels.
* ``operators``  table-level operations: validation and first-row
  deduplication, report metrics, data-quality profiles, analytics, time
  series, identity clustering, approximate statistics and models.
* ``sources``    readers and writers: raw tables, CSV, landing areas and the
  JSON report.
* ``plans``      end-to-end jobs (report job, repair job, dimension merge,
  partitioned writes) and one ``run_*`` entry point per query taking
  ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the validation and metrics.
"""

__version__ = "0.1.0"
