"""contrail: aircraft position-report analytics on Apache Spark.

The package turns landed feed responses and queue messages into a raw report
table, cleans and enriches the reports, answers traffic and congestion
questions, and scores unusual flight behaviour against a k-means model.

Layout:

* ``functions``  Column builders (categories, regions, JSON typing, rounding).
* ``operators``  ``DataFrame -> DataFrame`` transforms: cleaning, the merge,
  deduplication, congestion analytics and anomaly scoring.
* ``sources``    Decoding of landed responses, messages and archives (as
  tables or as raw landing folders), and the table sinks (raw append,
  versioned replace, activity log, CSV export).
* ``plans``      Jobs that read the landed tables under a root folder and run
  one complete piece of work, batch or report.
* ``streaming``  Structured Streaming jobs over landed message and response
  folders.

``python -m contrail list`` shows every job; ``python -m contrail run NAME
--root FOLDER`` runs one.
"""

__all__ = ["schemas"]
