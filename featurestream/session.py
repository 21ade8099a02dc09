"""Session helpers: UTC time zone and the shared work folder.

All event times, window bounds and the text form of times are UTC, so every
entry point pins the session time zone. Jobs that write tables or
checkpoints put them under Spark's checkpoint directory, which on a cluster
is a shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "featurestream",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for this library (UTC, no web UI, checkpoints cleaned up).

    The master and the number of shuffle partitions are left to the cluster's
    settings, such as those that ``spark-submit`` passes, unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; event times are UTC by convention."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings within this block. A streaming query that starts in it keeps them afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is Spark's checkpoint directory. When the session names none, a local
    session (tests, a laptop) gets a fresh folder of its own; a cluster
    session must set ``spark.checkpoint.dir`` to a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurestream-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settle(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read from there.

    Later steps neither repeat its work nor depend on executors that may be
    lost. Spark removes the files when the frame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    work_root(frame.sparkSession)
    return frame.checkpoint()


def keep_table(frame: DataFrame) -> DataFrame:
    """The frame written once as a Parquet table of its own under the work root and read from there.

    For frames about as large as the input: a checkpoint holds whole rows
    uncompressed, while a later step reads only the columns that it uses of a
    table. The table stays, as lazy results may still need it.
    """
    path = new_run_dir(frame.sparkSession, "kept")
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
