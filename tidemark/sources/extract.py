"""Reading raw extract files as numbered lines of text.

Files are read as plain text split only on ``\\n``, so a large file is cut into blocks
that separate tasks read in parallel. The lines are written once with their block and a row
id. From that copy, a running sum over each file's blocks gives the lines before a block,
which a join adds to each line's position inside its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stage


def drop_undecodable(text: Column) -> Column:
    """Remove byte sequences that are not valid UTF-8 from text read without decoding."""
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.regexp_replace(F.make_valid_utf8(text), "\ufffd", ""))


def file_base_name(path: Column) -> Column:
    """File name of a path as the scan reports it, that is with special characters encoded."""
    return F.url_decode(F.replace(F.regexp_extract(path, r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))


def text_lines(reader, path: str) -> DataFrame:
    """(path, block_start, value) rows from a batch or stream reader of text files.

    Lines end at ``\\n`` only: carriage returns stay in the value, so the record clean-up
    decides what to do with them. A final newline does not start an extra line. The text
    reader drops a byte-order mark at the very start of a file (later ones stay); the record
    clean-up would drop it anyway.
    """
    return (reader.format("text").option("lineSep", "\n").load(path)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block_start"), "value"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Turn (path, block_start, value) rows of a text scan into (file_name, line_no, value).

    Line numbers start at 1 in every file. Rows of one block are consecutive in one scan
    task, so a line's position in its block is its row id minus the block's first row id.
    """
    # Written once: a second scan of the files could split them at other places.
    numbered = stage(lines.withColumn("row_id", F.monotonically_increasing_id()), "extract_lines")
    before = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbered.groupBy("path", "block_start")
              .agg(F.count(F.lit(1)).alias("block_lines"), F.min("row_id").alias("first_row_id"))
              .select("path", "block_start", "first_row_id",
                      F.coalesce(F.sum("block_lines").over(before), F.lit(0)).alias("lines_before")))
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1
    return (numbered.join(blocks, ["path", "block_start"])
            .select(file_base_name(F.col("path")).alias("file_name"), line_no.cast("long").alias("line_no"),
                    drop_undecodable(F.col("value")).alias("value")))


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every extract file under ``path`` as numbered lines, large files split across tasks."""
    return number_lines(text_lines(spark.read, path))
