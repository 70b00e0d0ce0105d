"""Load a folder of school directory workbooks whose headers aren't known before.

Every workbook is read once. Its first row gives the headers, which are mapped to the canonical columns file by file,
so files may name and order their columns as they like. A workbook without a school code column, with two columns for
one canonical column, or with damage anywhere is rejected as a whole; the others still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.harmonize import CANONICAL, KEY, canonical_headers, harmonize
from tidemark.session import stage
from tidemark.sources.workbooks import read_sheets


def list_workbooks(sheets: DataFrame) -> DataFrame:
    """One row per workbook of ``read_sheets``: ``workbook``, ``headers``, ``columns`` and ``rejected_because``.

    ``columns`` has the canonical column of each header, or null where the header is not used. ``rejected_because``
    is null for accepted workbooks.
    """
    files = (sheets.where((F.col("row") == 1) | F.col("problem").isNotNull())
             .groupBy("workbook").agg(F.min_by("headers", "row").alias("headers"), F.max("problem").alias("problem")))
    used = F.array_compact("columns")
    twice = F.filter(F.array_distinct(used), lambda c: F.size(F.filter(used, lambda d: d == c)) > 1)
    reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
              .when(~F.array_contains(used, KEY), f"no header for {KEY}")
              .when(F.size(twice) > 0, F.concat(F.lit("several headers for "), F.array_join(twice, ", "))))
    return (files.withColumn("columns", canonical_headers(F.col("headers")))
            .select("workbook", "headers", "columns", reason.alias("rejected_because")))


def school_rows(sheets: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The data rows of all accepted workbooks in the canonical columns, with cleaned values.

    Columns that a workbook lacks are null; its other columns are dropped.
    """
    rejected = workbooks.where(F.col("rejected_because").isNotNull())
    rows = (sheets.where((F.col("row") > 1) & F.col("problem").isNull()).join(rejected, "workbook", "left_anti")
            .select("cells", canonical_headers(F.col("headers")).alias("columns")))
    cells = [F.get("cells", F.array_position("columns", c) - 1).alias(c) for c in CANONICAL]
    return harmonize(rows.select(*cells), "").drop("source")


def load_workbook_delivery(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Load all workbooks below ``folder``; returns the paths of two tables written below ``out_dir``.

    ``schools`` has the school rows, ``workbooks`` lists every workbook with its headers, how they map, and why it was
    rejected, if it was.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("workbooks", "schools")}
    sheets = stage(read_sheets(spark, folder), "workbook_delivery")
    list_workbooks(sheets).write.parquet(paths["workbooks"])
    school_rows(sheets, spark.read.parquet(paths["workbooks"])).write.parquet(paths["schools"])
    return paths
