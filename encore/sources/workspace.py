"""Where jobs put what they persist when the caller names no folder.

Model files, stream checkpoints and rolling tables must live on storage every
executor sees. The cluster names such a folder in `spark.checkpoint.dir`; jobs
use a sub-folder of it unless the caller passes `out_dir`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (a folder every executor sees) or pass out_dir")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder for one job's persisted state: under `out_dir` if given, else under
    the shared checkpoint folder, keyed by the input folder. Jobs never share one."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{job}"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/encore/{tag}/{job}"


def job_output(out: DataFrame, job: str, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """A job's result, computed once and stored in the checkpoint folder, and the folder for the
    files that the job writes from it: `out_dir` if given, else the job's own (see `job_dir`)."""
    return out.checkpoint(), out_dir.rstrip("/") if out_dir else job_dir(out.sparkSession, job, data_dir)
