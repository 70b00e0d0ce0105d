"""Fixed-width school directory records: layouts, layout routing and parsing.

A record is one line of text. Two layouts share the first 56 characters (code and name)
and differ after it; a line is US when its state slot holds two letters and its trailer
starts with 'US', and international otherwise. Parsing is a single projection over the
line column: no shuffle, no Python, and it runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import WS_CLASS, strip, zfill

TO_END = None
_MAX_LEN = 1 << 30


@dataclass(frozen=True)
class Field:
    name: str
    start: int            # 0-based character offset
    width: int | None     # None: to the end of the line


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]


def _layout(name: str, *fields: tuple) -> Layout:
    return Layout(name, tuple(Field(*f) for f in fields))


# Field offsets and widths of the directory extract, as (name, 0-based start, width).
US_SINGLE = _layout("us", ("code", 0, 6), ("school_name", 6, 50), ("address1", 56, 280),
                    ("city", 336, 50), ("state", 386, 2), ("zip_code", 388, 51), ("trailer", 439, TO_END))
INTL_SINGLE = _layout("international", ("code", 0, 6), ("school_name", 6, 50), ("address1", 56, 280),
                      ("city", 336, 61), ("state", 397, 32), ("zip_code", 429, 10), ("trailer", 439, 11))
US_SPLIT = _layout("us", ("code", 0, 6), ("school_name", 6, 50), ("address1", 56, 100),
                   ("address2", 156, 180), ("city", 336, 50), ("state", 386, 2), ("zip_code", 388, 51),
                   ("trailer", 439, TO_END))
INTL_SPLIT = _layout("international", ("code", 0, 6), ("school_name", 6, 50), ("address1", 56, 100),
                     ("address2", 156, 80), ("address3", 236, 100), ("city", 336, 61), ("state", 397, 32),
                     ("zip_code", 429, 10), ("trailer", 439, 11))

SINGLE_ADDRESS_COLUMNS = ["hs_ceeb_code", "school_name", "address1", "city", "state", "zip_code",
                          "country", "school_type"]
SPLIT_ADDRESS_COLUMNS = ["hs_ceeb_code", "school_name", "address1", "address2", "city", "state",
                         "zip_code", "country", "school_type"]
TRAILER_START = 439


def clean_line(value: Column | str) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.regexp_replace(v, r"\A\x{FEFF}", ""), r"\r\z", "")


def is_blank(line: Column) -> Column:
    return strip(line) == ""


def is_us_record(line: Column) -> Column:
    """Two letters in the US state slot and a trailer beginning with 'US'."""
    state = strip(F.substring(line, 387, 2))
    trailer = strip(F.substring(line, 440, 2))
    return state.rlike(r"^\p{L}{2}$") & (trailer == "US")


def layout_name(line: Column) -> Column:
    return F.when(is_us_record(line), F.lit("us")).otherwise(F.lit("international"))


def _token(text: Column, i: int) -> Column:
    return F.coalesce(F.get(F.split(strip(text), rf"(?U){WS_CLASS}+"), i), F.lit(""))


def kept_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines after clean-up, without blank ones, as column ``line``."""
    return (lines.withColumn("line", clean_line(value_col))
            .where(~is_blank(F.col("line"))))


def parse_records(lines: DataFrame, split_address: bool, value_col: str = "value",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse non-blank lines into the school table; every output column is non-null text.

    Built as three narrow projections (routing flag, raw slices, final fields) so each
    expression stays small; Catalyst fuses them into one code-generated stage.
    """
    us, intl = (US_SPLIT, INTL_SPLIT) if split_address else (US_SINGLE, INTL_SINGLE)
    line = F.col("line")
    routed = kept_lines(lines, value_col).select(*keep, "line", is_us_record(line).alias("__us"))
    raw = []
    for lay, tag in ((us, "u"), (intl, "i")):
        raw += [F.substring(line, f.start + 1, f.width or _MAX_LEN).alias(f"__{tag}_{f.name}") for f in lay.fields]
    sliced = routed.select(*keep, "__us", *raw)
    is_us = F.col("__us")

    def pick(name):
        return strip(F.when(is_us, F.col(f"__u_{name}")).otherwise(F.col(f"__i_{name}")))

    cols = {"hs_ceeb_code": zfill(pick("code")), "school_name": pick("school_name"), "address1": pick("address1")}
    if split_address:
        cols["address2"] = F.when(is_us, strip(F.col("__u_address2"))).otherwise(
            F.concat_ws(", ", F.nullif(strip(F.col("__i_address2")), F.lit("")),
                        F.nullif(strip(F.col("__i_address3")), F.lit(""))))
    trailer = pick("trailer")
    cols.update({"city": pick("city"), "state": pick("state"), "zip_code": pick("zip_code"),
                 "country": _token(trailer, 0), "school_type": _token(trailer, 1)})
    names = SPLIT_ADDRESS_COLUMNS if split_address else SINGLE_ADDRESS_COLUMNS
    return sliced.select(*keep, *[cols[n].alias(n) for n in names])
