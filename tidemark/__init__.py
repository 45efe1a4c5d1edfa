"""tidemark: service telemetry on Spark.

Validate JSON-lines event feeds, keep the latest version of each event,
compute per-service per-minute metrics, and query the stored results, in
batch or as Structured Streaming jobs. Runnable jobs are in
``tidemark.plans.jobs``; the DataFrame operators they compose are in
``tidemark.operators``.
"""

__version__ = "0.1.0"
