"""Session settings the engine relies on, and the shared folder it writes to."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs: UTC everywhere, last-wins duplicate JSON keys,
# Parquet timestamps as microseconds (INT96 carries no min/max statistics,
# which would defeat predicate pushdown on event_ts), and generated methods
# no larger than the JVM's JIT compiles (the validation projection is wide;
# beyond 8000 bytes of bytecode HotSpot would interpret it).
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators assume and make the package
    importable by Python workers. Idempotent."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so pandas
    functions defined in it can be unpickled by the Python workers."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "tidemark"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tidemark"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, since a machine-local folder would not be
    visible to other executors.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable location for one job's tables under the shared folder."""
    return "/".join([shared_dir(spark), "tidemark", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder (for one run's scratch)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)

