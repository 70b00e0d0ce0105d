"""Versioned tables with commit records, for jobs that must resume exactly once.

Every run or micro-batch writes its outputs under ``<store>/v=<version>/`` and then a
one-row commit record under ``<store>/_commits/v=<version>``, both through Spark's own
file commit protocol. Readers only trust versions that have a commit record, so output of
a run that stopped midway is ignored and simply rewritten by the next attempt with the
same version number.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits_path(store: str) -> str:
    return f"{store}/_commits"


def version_path(store: str, version: int, name: str) -> str:
    return f"{store}/v={version:012d}/{name}"


def latest_commit(spark: SparkSession, store: str, before: int | None = None) -> dict | None:
    """The commit record of the highest version, or of the highest one below ``before``; None if there is none."""
    try:
        commits = spark.read.schema("version long, info string").json(_commits_path(store))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        commits = commits.where(F.col("version") < before)
    last = commits.orderBy(F.desc("version")).first()
    return last and {"version": last["version"], **json.loads(last["info"])}


def commit(spark: SparkSession, store: str, version: int, info: dict) -> None:
    """Record ``version`` as committed, with ``info`` (JSON-serialisable)."""
    (spark.createDataFrame([(version, json.dumps(info, default=str))], "version long, info string")
     .coalesce(1).write.mode("overwrite").json(f"{_commits_path(store)}/v={version:012d}"))


def write_version(df: DataFrame, store: str, version: int, name: str) -> str:
    path = version_path(store, version, name)
    df.write.mode("overwrite").parquet(path)
    return path
