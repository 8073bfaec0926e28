"""Session settings and the shared working folder.

All jobs read and write times as UTC wall-clock values, so the session time
zone must be UTC.  Working tables (checkpoints, report folders made by the
ready-to-run jobs) live under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``; nothing is written to machine-local scratch space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; event times are UTC wall times."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder is configured by the cluster.  It must be visible to every
    executor (HDFS, object storage or a shared mount), because checkpoints and
    working tables written there must survive the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; the jobs need a shared folder for "
            "checkpoints and working tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    name = "-".join(parts + (uuid.uuid4().hex[:12],))
    return f"{checkpoint_root(spark)}/storefront-work/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Target size of one shuffle or scan partition: large enough to amortise task
# start-up, small enough to aggregate in executor memory without spilling.
PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files under ``paths`` (file system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in [paths] if isinstance(paths, str) else paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        total += int(hpath.getFileSystem(conf).getContentSummary(hpath).getLength())
    return total


# Every shuffle of these jobs carries map-side combined aggregates, a small
# fraction of the input; start with one shuffle partition per this many input
# bytes and let adaptive execution merge what turns out small.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 16 * PARTITION_BYTES
MIN_SHUFFLE_PARTITIONS = 200
MAX_SHUFFLE_PARTITIONS = 20_000


def tune_for_input(spark: SparkSession, total_bytes: int) -> dict[str, str]:
    """Size scans and shuffles for an input of ``total_bytes``.

    Scan splits and the shuffle partition target are :data:`PARTITION_BYTES`.
    The initial number of shuffle partitions grows with the input (one per
    :data:`INPUT_BYTES_PER_SHUFFLE_PARTITION`) between 200 and 20,000, so
    100 TB starts at about 20,000; adaptive execution then merges small
    partitions and splits skewed ones.  Returns the settings applied.
    """
    partitions = min(
        MAX_SHUFFLE_PARTITIONS,
        max(MIN_SHUFFLE_PARTITIONS, -(-total_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION)),
    )
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
