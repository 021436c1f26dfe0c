"""heatwise: a Spark warehouse for heat-based sports competition results.

The package turns landed result feeds of two providers (JSON division documents,
event catalogue polls, rosters, ladder XML, heat score sheets and saved web pages)
into typed fact tables, final standings, an athlete master table and a current
event table.

Layout:

* ``functions``  column expressions (text, dates, ids, name similarity)
* ``sources``    declared schemas and readers of landed documents
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
