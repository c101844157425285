"""citesnap: daily citation-snapshot analytics on Spark.

A raw feed of parking and camera citations is pulled once per report date.
The library turns each delivery into a typed, deduplicated snapshot, checks
its quality, compares it with the previous snapshot, builds trends and
leaderboards, scores the run history for anomalies, raises alerts and
publishes partitioned tables. Every operator is a lazy DataFrame function;
only sinks and whole runs trigger Spark actions.
"""

__version__ = "0.1.0"
