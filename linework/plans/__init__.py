"""End-to-end jobs and the named queries over the input tables, each a function of
``(spark, folder)`` where ``folder`` holds ``<table>.parquet``."""
