"""A SparkSession configured for the cycle's jobs.

Adaptive execution is on: it turns a join into a broadcast only when the
side's measured size is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
splits skewed join partitions (a placeholder identifier can hold a large share
of the queue), and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are coalesced towards this size after each stage, so
    # ``spark.sql.shuffle.partitions`` can be set high (for example a few
    # times the executor cores) without producing tiny tasks on small inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "requeue",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF`.

    ``checkpoint_dir`` must be a folder shared by all executors; durable
    intermediate results of the jobs go there. It is only set when the
    session does not name one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if checkpoint_dir and not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(checkpoint_dir)
    return spark
