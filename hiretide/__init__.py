"""Job-posting analytics on Apache Spark: from daily board snapshots to hiring reports."""

__version__ = "0.1.0"
