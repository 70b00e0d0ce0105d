"""Keep a stored school directory equal to the latest monthly extract, with a list of what each month changed.

The store has one version for each month that changed something: the whole directory and the list of changed school
codes. A version counts from the moment its commit record is written. So a run that stops midway leaves the stored
directory as it was and can simply be repeated, and a month that is already stored adds no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.harmonize import KEY
from tidemark.operators.snapshots import REPEATED, key_differences
from tidemark.plans.extract import split_address_table
from tidemark.session import stage
from tidemark.sources.extract import drop_undecodable, text_lines
from tidemark.streaming.versioned import commit, latest_commit, version_path, write_version


def stored_directory(spark: SparkSession, store: str) -> DataFrame | None:
    """The directory as last stored, or None before the first month."""
    last = latest_commit(spark, store)
    return last and spark.read.parquet(version_path(store, last["version"], "directory"))


def stored_changes(spark: SparkSession, store: str, version: int) -> DataFrame:
    """What the month stored as ``version`` changed: the code, ``change`` and ``changed_columns``."""
    return spark.read.parquet(version_path(store, version, "changes"))


def update_directory(month: DataFrame, store: str, key: str = KEY) -> DataFrame:
    """Store ``month`` as the current directory and return its change list against the one stored before.

    The first month adds every code. If ``month`` holds the stored rows, in any order, the store stays as it is and
    the change list is empty. Rows that only occur more or less often are stored, but they are no change.
    """
    spark = month.sparkSession
    last = latest_commit(spark, store)
    version = last["version"] + 1 if last else 0
    before = stored_directory(spark, store) if last else month.limit(0)
    differences = stage(key_differences(before, month, key), "directory_changes")
    changes = differences.where(F.col("change") != REPEATED)
    if last and differences.isEmpty():
        return changes
    write_version(changes, store, version, "changes")
    write_version(month, store, version, "directory")
    commit(spark, store, version, {})
    return changes


def load_monthly_extract(spark: SparkSession, extract_path: str, store: str) -> DataFrame:
    """Parse the text files of one monthly extract and update the stored directory with them."""
    lines = text_lines(spark.read, extract_path).select(drop_undecodable(F.col("value")).alias("value"))
    return update_directory(split_address_table(lines), store)
