"""Spark session settings suited to the freight jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every freight job wants: adaptive execution (partition coalescing
# and skew splitting at runtime), UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
               max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle settings sized for an input of ``input_bytes``.

    The initial shuffle partition count gives each partition about
    ``partition_bytes`` of input; adaptive execution then coalesces small
    partitions towards the same advisory size and splits skewed ones.
    """
    partitions = max(8, min(max_partitions, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * 1024 ** 2)),
    }


def get_spark(master: str | None = None, app_name: str = "freightlens",
              conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the freight defaults applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and materialised tables go below it, so that they
    survive the loss of any executor. Raises when the setting is missing.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        # A single-machine session (tests, trials) gets a folder of its own.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightlens-"))
        value = sc.getCheckpointDir()
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for it")
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"
