"""linework: batch and streaming analytics over delimited text and Parquet tables, on Spark.

The package is organised the way a Spark job is built:

* ``functions`` - column expressions (text splitting, lenient dates, weekday labels, number checks)
* ``sources``   - readers and writers for line-oriented text files and landed file tables
* ``operators`` - DataFrame-to-DataFrame building blocks (tags, aggregates, joins, ranking, matrices,
                  graphs, sketches, models, upserts)
* ``plans``     - the end-to-end jobs and the named queries built from the operators
* ``streaming`` - Structured Streaming versions of the jobs, with checkpointed state
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
