"""CSV folders written and read the way spreadsheet tools expect.

Fields are quoted only when they hold a comma, quote or line break, quotes are doubled,
and the empty string is written bare; reading back keeps '' as '' and every column as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import null_tokens_to_null



def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a folder of CSV parts with a header row; booleans are written as True/False."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            out = out.withColumn(f.name, F.when(F.col(f.name), "True").when(~F.col(f.name), "False"))
    (out.write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("escapeQuotes", True).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("comment", "\u0001")  # otherwise the writer quotes fields that start with #
     .option("lineSep", "\n")
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
             null_tokens: bool = False) -> DataFrame:
    """Read a CSV folder or file with a header, every column as text, white space kept.

    With ``null_tokens`` off, nothing becomes null: an empty field reads as ''. With it
    on, empty fields and values equal to the common null tokens become null.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    df = reader.csv(path)
    if null_tokens:
        return df.select(*[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])

