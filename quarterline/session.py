"""Session settings and shared output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps and adaptive
# execution so shuffle partitions are coalesced and skewed joins are split.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "quarterline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in SESSION_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def ensure_utc(spark: SparkSession) -> None:
    """Calendar dates are taken in UTC: the tables hold UTC instants, and
    days, quarters and as-of cut-offs are defined on the UTC calendar."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def arrow_batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, Python gets so many rows at a time; for tables whose rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(key) if old is None else spark.conf.set(key, old)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting points at shared storage and is used as is.  When
    it is unset, a local session (a test, a laptop) gets a fresh folder of its
    own; a cluster session stops with an error rather than write job state to
    one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage when running on a cluster")
    local = tempfile.mkdtemp(prefix="quarterline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    `spark.quarterline.outputDir` wins when set; otherwise a folder beside the
    checkpoint directory is used, so outputs land on the same shared storage.
    """
    explicit = spark.conf.get("spark.quarterline.outputDir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/quarterline-out"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
