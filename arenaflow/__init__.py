"""arenaflow: a Spark engine that turns captured esports statistics pages into a typed warehouse.

Layers:

* ``functions`` – native column expressions that clean scraped text (numbers, dates, URLs, flags).
* ``sources`` – readers for captured pages, warehouse tables and run-state files.
* ``operators`` – HTML extraction, routing, keyed merges, integrity checks and work-list jobs.
* ``plans`` – end-to-end jobs: the match snapshot, match loading and batch ingestion.
* ``sinks`` – CSV / JSON / Parquet exports, the snapshot bundle and its publication.
* ``streaming`` – the continuous versions of the loads, on Structured Streaming.
"""

__version__ = "0.1.0"
