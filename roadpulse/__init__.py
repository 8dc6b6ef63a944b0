"""roadpulse: road-traffic analytics as Spark DataFrame operators.

Vehicle location pings become per-link speeds; speeds train robust per-link
thresholds (median and scaled median absolute deviation); readings under a
link's lower threshold are flagged, in batch or with Structured Streaming, and
routed to nearby roadside message boards. The same package builds road
networks, street closures and trip demand from map extracts and survey trips,
and compares simulated trip outcomes and alert timing across scenarios.

Sub-packages:

* ``sources``   -- declared-schema readers and writers (Parquet tables, CSV,
  XML, JSON documents, message streams).
* ``functions`` -- column expressions shared by operators (JSON decoding,
  geodesy, stable ids, skew-safe sequence pairing, statistics).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
* ``plans``     -- named end-to-end queries over a folder of tables.
"""

__version__ = "0.1.0"
