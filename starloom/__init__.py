"""starloom: raw retail drops to a tested star schema, on plain Spark.

The library turns daily CSV (or parquet) drops of a six-table shop schema into
typed bronze tables, conformed one-row-per-key silver tables and a gold star
schema with an incrementally loaded order fact, plus the monitoring, audit and
analytics jobs a data team runs on top of those layers.

Layout:

* ``contracts``  declared table contracts (columns, types, keys, tie orders)
* ``sources``    drop readers and writers, the versioned table store
* ``functions``  column expressions (strict dates, batch dates, names, money)
* ``operators``  reusable DataFrame -> DataFrame steps (fill, survivor dedup,
                 quarantine, key checks, merges, histories, sketches, graphs)
* ``plans``      the bronze, silver and gold builds, the pipeline runs and the
                 analytics and audit jobs composed from the operators
* ``streaming``  Structured Streaming versions of the drop-by-drop jobs
"""

__all__ = ["contracts"]
