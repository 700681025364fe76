"""Session settings and shared working folders.

Jobs that cut lineage (checkpoints) or publish side outputs need a folder that every
executor can reach. That folder is the cluster's ``spark.checkpoint.dir``. Only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Input bytes per initial shuffle partition. Shuffled rows are a pruned, partially
# aggregated fraction of the input, and adaptive execution merges partitions down
# to the advisory size, so one partition per GiB of input leaves room both ways.
INPUT_BYTES_PER_PARTITION = 1024 ** 3


def scale_conf(input_bytes: int, total_cores: int,
               bytes_per_partition: int = INPUT_BYTES_PER_PARTITION) -> dict[str, str]:
    """Shuffle settings for an input of ``input_bytes`` on ``total_cores`` task slots.

    Shuffles start with one partition per ``bytes_per_partition`` of input (at least
    two per core), and adaptive execution merges small ones after each stage, so a
    partition stays within executor memory at any input size; 100 TB starts at about
    100,000 partitions. Joins that grow their input (pairings, resampling) are split
    further by the skew-join settings and by ``group_pair_join``.
    """
    partitions = max(2 * total_cores, -(-input_bytes // bytes_per_partition))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(app_name: str = "shelfrank", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    With ``input_bytes`` and ``total_cores`` the shuffle partitions are sized for the
    input (``scale_conf``); ``conf`` overrides everything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes, total_cores) if input_bytes and total_cores else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    The cluster's ``spark.checkpoint.dir`` wins. A local session without one gets a
    fresh temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shelfrank-jobs/{job}/{uuid.uuid4().hex}"


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when the query ends.

    Otherwise they stay until the JVM collects the query's objects, so the steps of a long job add
    up on disk. A DataFrame that is made inside and runs twice is shuffled twice.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
