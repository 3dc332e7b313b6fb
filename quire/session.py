"""Session-level helpers: where jobs may write, and guarded broadcasts."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a side table may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name a shared file system; it is never invented.
    In local mode, where it is unset, a fresh folder is created and registered so
    that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="quire-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger tables are returned unmarked,
    so Spark plans a shuffle join (and adaptive execution may still pick a broadcast
    from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is small by design, failing clearly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not meant to be collected")
    return rows


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new shared folder and read from there: later readers take only their columns."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer partitions than the cluster has cores.

    Inputs stored as a few large row groups scan in a few tasks; CPU-heavy text work on
    them would otherwise leave most cores idle. Large inputs already have many
    partitions and pass through unchanged.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(wanted, key) if df.rdd.getNumPartitions() < wanted else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    The text UDFs run library code inside Python workers. Once per application the
    package is zipped and registered with ``addPyFile``, which distributes it with
    the job; where the package is already installed on the nodes this is harmless.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="quire-package-"), "quire"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
