"""Spark session defaults for ledgerly jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# On a cluster, coalesce shuffle partitions to the advisory size rather than to the most tasks: on a
# shared cluster many tiny tasks cost more than they gain (Spark's own advice for this setting).
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerly",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and let the launcher decide; the
    shuffle partition count should then be sized to the data (about 128 MB
    of shuffle data per partition), AQE coalesces it at run time.  On a
    non-local master the settings of ``CLUSTER_CONF`` are added where
    neither the launcher nor ``extra_conf`` set them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        launched = spark.sparkContext.getConf()
        for key, value in CLUSTER_CONF.items():
            if key not in conf and not launched.contains(key):
                spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; on
    a cluster the setting must name a shared file system, so its absence is
    an error rather than a silent machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for written tables")
        configured = tempfile.mkdtemp(prefix="ledgerly-shared-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured.rstrip("/")
