"""Session settings the jobs rely on.

:func:`configure` sets the options a data team would put in the cluster's
defaults; :func:`local_session` builds a small local session for tests and
trials. Neither starts the Spark web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied to any session that runs these jobs.
SESSION_SETTINGS = {
    # GBK decoding in `decode`, with U+FFFD for undecodable bytes.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (hot shops or goods), switch joins to broadcast when a
    # side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the job settings, no web UI and quiet logs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillwright")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
