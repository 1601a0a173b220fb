"""changeyard: change-data-capture analytics on Spark.

The library turns database snapshots and change feeds into JSON change
envelopes, routes them by table, decodes them into typed DataFrames, keeps
keyed tables and multi-table left-join reports current, and writes results
and their changelogs to topics, files and JDBC tables.  Everything is plain
DataFrame / Spark SQL / Structured Streaming code, so Catalyst plans it and
the same functions run in batch jobs and inside ``foreachBatch``.

Sub-packages:

* ``functions`` - column expressions (name splitting, JSON, keys, time).
* ``sources``   - change feeds, raw capture records, topics, JDBC.
* ``operators`` - decoding, keyed tables, left-join chains, changelogs.
* ``plans``     - the reports and checks built from the operators.
* ``streaming`` - Structured Streaming jobs with checkpoints.
"""

from changeyard.tables import PlantTables, load_plant_tables

__all__ = ["PlantTables", "load_plant_tables"]
