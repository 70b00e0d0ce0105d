"""Named tables stored as parquet below a folder, read directly or as catalog views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

MARKETING_TABLES = ("person_streams", "streams", "marketing_activity", "person_sub_products")
DIRECTORY_SOURCES = ("schools_src_c", "schools_src_e", "schools_src_p")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_tables(spark: SparkSession, tables_dir: str, names: Iterable[str],
                    prefix: str = "") -> dict[str, str]:
    """Expose tables as temporary catalog views and return {table: view name}.

    Jobs written against the catalog then read them with ``spark.table``; the views are
    plain scans, so pruning and pushdown behave exactly as for ``spark.read.parquet``.
    """
    views = {}
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, tables_dir, name).createOrReplaceTempView(view)
        views[name] = view
    return views
