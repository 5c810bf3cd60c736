"""moodstream: estimate the mood of cities from social posts with Spark.

The package is organised as plain DataFrame building blocks:

* ``functions``  - Column -> Column helpers (JSON triage, dates, text scoring, byte codecs, routing draws)
* ``sources``    - readers and writers for the tables, dictionaries, regions and sinks
* ``operators``  - DataFrame -> DataFrame steps (ingest, scoring, timelines, store repair, reports)
* ``plans``      - the named jobs, each a function of (spark, data_dir)
* ``streaming``  - Structured Streaming versions of routing, ingest and live mood
"""

__version__ = "0.1.0"
