"""Session settings and the shared working folder.

Jobs that must cut lineage or write intermediate tables use the shared folder
that the cluster names in ``spark.checkpoint.dir``. Only a local session may
fall back to a folder of its own, because a machine-local folder is not visible
to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Names the folder in which jobs publish their reports and tables.
OUTPUT_SETTING = "varejo.output.dir"

# Settings the jobs are designed for. AQE re-plans joins and coalesces shuffle
# partitions at run time and splits skewed join partitions (one customer id,
# the counter-sale account, can hold a large share of all lines). Session time
# zone is pinned so that dates derived from timestamps do not depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings sized for a cluster with ``total_cores`` task slots.

    File splits of 256 MB keep scan tasks few but still many times the slots
    (100 TB is about 400,000 splits). Shuffles carry projected, map-side
    combined data, taken as a quarter of the input: they start from about
    256 MB per partition (at least three waves of the slots, at most 100,000
    partitions, since map outputs times reducers is the number of shuffle
    blocks), and AQE coalesces small partitions and splits skewed ones.
    """
    partitions = max(3 * total_cores, 200)
    if input_bytes:
        partitions = max(partitions, input_bytes // 4 // (256 * 1024 * 1024))
    partitions = min(partitions, 100_000)
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "varejo",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh temporary folder; any other session must
    name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="varejo-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, in the folder that ``varejo.output.dir``
    names or else in the shared working folder."""
    outputs = spark.conf.get(OUTPUT_SETTING, None) or f"{work_dir(spark)}/varejo-runs"
    return f"{outputs.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
