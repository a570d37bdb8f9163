"""cartwheel: clickstream and order analytics for an online shop, built on Spark.

Layers:

* ``sources``   - fixed wire schemas, landed tables, the raw event log (batch or stream)
* ``functions`` - column expressions: event-time parsing, channel, order size, money rounding
* ``operators`` - DataFrame -> DataFrame steps: enrich, explode, validate, dedup, windows,
                  curated summaries and the warehouse star schema
* ``plans``     - whole jobs and reports: the fourteen reports, the daily curation job,
                  lake and warehouse writers, catalog registration
* ``streaming`` - the Structured Streaming ingest jobs

Importing the package never starts a Spark session.
"""

__version__ = "0.1.0"
