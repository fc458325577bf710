"""Where jobs keep the tables and models they write.

Every written artifact lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so all executors see it and it survives the loss of
any one of them.  Nothing is written to a machine-local folder unless the
session runs in local mode and names no shared folder at all.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORK_SUBDIR = "deskline"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    The checkpoint folder is set for the session if it was not, so that
    ``DataFrame.checkpoint`` works.  In local mode with no folder configured a
    fresh scratch folder is taken; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="deskline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured.rstrip("/") + "/rdd")
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder of this library."""
    return "/".join([shared_dir(spark), _WORK_SUBDIR, *parts])


def output_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The stable location of a job's output table for one set of landed tables."""
    return work_path(spark, name, fingerprint(tables_dir.rstrip("/")))


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never used before."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def fingerprint(*parts: object) -> str:
    """Short stable digest of the inputs that decide an artifact."""
    h = hashlib.sha1()
    for p in parts:
        h.update(repr(p).encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()[:16]


def input_state(table: DataFrame) -> str:
    """Digest of the path, size and change time of every file a landed table consists of.

    A table rewritten in place has another state.  The files are compared by
    the cluster; only the digest comes back.
    """
    meta = [F.col(f"_metadata.{m}") for m in ("file_path", "file_size", "file_modification_time")]
    files = table.select(F.xxhash64(*meta).alias("file")).distinct()
    return fingerprint(*files.agg(F.count("*"), F.bit_xor("file")).first())


def is_current(spark: SparkSession, path: str, state: str) -> bool:
    """Whether the artifact at ``path`` was completed from inputs in this state."""
    made_from = try_read_parquet(spark, f"{path}-inputs")
    return made_from is not None and [r.state for r in made_from.collect()] == [state]


def mark_made_from(spark: SparkSession, path: str, state: str) -> None:
    """Note beside an artifact what it is made from; an empty state while it is being replaced."""
    spark.range(1).select(F.lit(state).alias("state")).write.mode("overwrite").parquet(f"{path}-inputs")


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when nothing is stored there; an unreadable table fails."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder.

    Used where a plan is read several times (a training split, scored rows)
    or where recomputing it would repeat outside calls.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
