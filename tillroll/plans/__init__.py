"""End-to-end jobs and the ``run_*`` entry points, each taking ``(spark, data_dir)``."""
