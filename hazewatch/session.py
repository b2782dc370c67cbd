"""Where jobs keep their outputs, state and stream checkpoints.

All of it lives under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees it and a lost executor loses nothing. Each run takes a fresh
sub-folder; nothing is ever cleared.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session configuration."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return f"{shared_root(spark)}/hazewatch/{job}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and return its path.

    A version counts as committed (:func:`committed_versions`, prefix ``v=``) only once
    Spark's job commit has written its ``_SUCCESS`` marker, so readers that take the
    newest committed version switch from the old contents to the new ones in one step and
    never see a half-written table.
    """
    version = f"{table_dir.rstrip('/')}/v={time.time_ns():020d}"
    df.write.mode("errorifexists").parquet(version, partitionBy=partition_by)
    return version


def committed_versions(
    spark: SparkSession, table_dir: str, prefix: str, after: int | None = None, upto: int | None = None
) -> list[tuple[int, str]]:
    """``(number, path)`` of every committed ``<prefix>N`` sub-folder, in ascending order.

    With ``after`` and ``upto`` only the folders with ``after < N <= upto`` are looked at.
    """
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix)):
            continue
        number = int(name[len(prefix):])
        if (after is not None and number <= after) or (upto is not None and number > upto):
            continue
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((number, f"{table_dir.rstrip('/')}/{name}"))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))
