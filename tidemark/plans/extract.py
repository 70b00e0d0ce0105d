"""Fixed-width extract ingestion and the audits around it.

The raw extract arrives as numbered lines (``file_name``, ``line_no``, ``value``), either
from the ``school_extract_lines`` table or from text files via
:func:`tidemark.sources.extract.read_extract_lines`. Parsing is a narrow projection, so
the whole ingestion runs as one stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.operators.fixed_width import (TRAILER_START, SPLIT_ADDRESS_COLUMNS, clean_line,
                                            is_us_record, kept_lines, layout_name, parse_records)
from tidemark.session import scratch_path
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.extract import drop_undecodable
from tidemark.sources.tables import read_table


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's lines as stored, with undecodable bytes removed."""
    lines = read_table(spark, tables_dir, "school_extract_lines")
    return lines.withColumn("value", drop_undecodable(F.col("value")))


def single_address_table(lines: DataFrame) -> DataFrame:
    return parse_records(lines, split_address=False)


def split_address_table(lines: DataFrame) -> DataFrame:
    return parse_records(lines, split_address=True)


def fixed_width_single_address(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight-column school table; also written as a CSV folder with a header row."""
    table = single_address_table(extract_lines(spark, tables_dir))
    write_csv(table, out_dir or scratch_path(spark, "fixed_width_single_address"))
    return table


def fixed_width_split_address(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nine-column school table; also written as a CSV folder with a header row."""
    table = split_address_table(extract_lines(spark, tables_dir))
    write_csv(table, out_dir or scratch_path(spark, "fixed_width_split_address"))
    return table


def fixed_width_layout_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every non-blank line: the layout it is parsed with and its cleaned length."""
    kept = kept_lines(extract_lines(spark, tables_dir))
    return kept.select("file_name", "line_no", layout_name(F.col("line")).alias("layout"),
                       F.length("line").cast("int").alias("line_length"))


def extract_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: all, BOM, CR, blank, short, replacement-character and US lines."""
    lines = extract_lines(spark, tables_dir)
    v, line = F.col("value"), clean_line("value")
    blank = strip(line) == ""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v.startswith("\ufeff"), 1)).alias("bom_lines"),
        F.count(F.when(v.endswith("\r"), 1)).alias("cr_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(~blank & (F.length(line) < TRAILER_START), 1)).alias("short_lines"),
        F.count(F.when(F.contains(line, F.lit("\ufffd")), 1)).alias("replacement_lines"),
        F.count(F.when(~blank & is_us_record(line), 1)).alias("us_lines"))


def extract_code_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that occur on two or more parsed lines, with their distinct names."""
    t = split_address_table(extract_lines(spark, tables_dir))
    return (t.groupBy("hs_ceeb_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("school_name").alias("distinct_names"))
            .where(F.col("lines") >= 2))


def extract_country_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records per layout, trailer country and school type."""
    lines = extract_lines(spark, tables_dir).withColumn("layout", layout_name(clean_line("value")))
    parsed = parse_records(lines, split_address=False, keep=("layout",))
    return parsed.groupBy("layout", "country", "school_type").agg(F.count(F.lit(1)).alias("records"))


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine-column table as CSV and read it back as text, '' kept as ''."""
    path = write_csv(split_address_table(extract_lines(spark, tables_dir)),
                     out_dir or scratch_path(spark, "csv_round_trip"))
    return read_csv(spark, path, columns=SPLIT_ADDRESS_COLUMNS)


def workbook_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    rows_per_file: int | None = None) -> DataFrame:
    """Export the nine-column table as workbooks and return the rows read back from them.

    Every task writes its own files, each kept within the sheet row limit; empty cells
    read back as ''.
    """
    from tidemark.sources.workbooks import SHEET_ROW_LIMIT, read_workbooks, write_workbooks
    path = out_dir or scratch_path(spark, "workbook_export")
    write_workbooks(split_address_table(extract_lines(spark, tables_dir)), path,
                    rows_per_file=rows_per_file or SHEET_ROW_LIMIT - 1)
    return read_workbooks(spark, path, SPLIT_ADDRESS_COLUMNS, empty_as_null=False)
