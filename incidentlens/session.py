"""Session settings and shared output folders.

The caller owns the SparkSession. Jobs that write tables, checkpoints or
stream state put them under the shared folder the cluster names in
``spark.checkpoint.dir``; on a cluster nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster. AQE re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; they are Spark's defaults but are stated here on purpose.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Per-key streaming state (one entry per report number) is kept in RocksDB
# so it can outgrow executor heap.
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above, leaving ones already set alone."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: writing jobs need a folder every executor
    sees, so an unset value raises. In local mode (one machine) an unset
    value is replaced by a fresh temporary folder, which then also serves
    ``DataFrame.checkpoint()``.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; writing jobs need a shared folder "
                "(set spark.checkpoint.dir or pass an explicit output path)"
            )
        value = tempfile.mkdtemp(prefix="incidentlens-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    What follows neither computes them again nor depends on an executor that
    may be lost.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/incidentlens/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of ``job`` over ``data_dir`` under the shared folder.

    Later runs over the same input find it again: a writer replaces its last
    output, and a stream resumes from its checkpoint.
    """
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/incidentlens/{job}/{name}"
