"""Ingest extract files as they arrive in a folder, each file exactly once.

The file source records which files each micro-batch took in its checkpoint; files are read
as lines split across tasks, numbered exactly per file, and parsed like the batch ingestion. Output of a
micro-batch goes to its own ``batch=<id>`` folder with overwrite, so replaying a batch
after a restart rewrites instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.fixed_width import SPLIT_ADDRESS_COLUMNS, parse_records
from tidemark.sources.extract import number_lines, text_lines

TARGET_COLUMNS = ["file_name", "line_no", *SPLIT_ADDRESS_COLUMNS]


def extract_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of (path, block_start, value) line rows of the files arriving in ``folder``."""
    return text_lines(spark.readStream.schema("value string").option("maxFilesPerTrigger", files_per_batch),
                      folder)


def parse_files(file_lines: DataFrame) -> DataFrame:
    lines = number_lines(file_lines)
    return parse_records(lines, split_address=True, keep=("file_name", "line_no")).select(*TARGET_COLUMNS)


def start_extract_ingest(spark: SparkSession, folder: str, target: str, checkpoint: str,
                         files_per_batch: int = 1, trigger: dict | None = None):
    """Start the ingestion stream; returns the ``StreamingQuery``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parse_files(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return (extract_file_stream(spark, folder, files_per_batch).writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*TARGET_COLUMNS)
