"""Bring directory sources with different headers to one canonical schema.

Headers are lower-cased and renamed through a synonym table; columns outside the canonical
schema are dropped; values are cleaned with native Column rules. Everything here is a
projection, so it adds no stage to the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text

KEY = "hs_ceeb_code"
CANONICAL = ["hs_ceeb_code", "school_name", "address1", "address2", "city", "state", "zip", "country"]
FIELDS = CANONICAL[1:]
ADDRESS_FIELDS = ["address1", "address2", "city", "state", "zip", "country"]

# Accepted header spellings (after lower-casing) for each canonical column.
HEADER_SYNONYMS = {
    "hs_ceeb_code": ("hs_ceeb_code", "ceeb_cd", "ceeb_code", "ceeb", "hs_ceeb"),
    "school_name": ("school_name", "name", "hs_name"),
    "address1": ("address1", "addr1", "address_line_1"),
    "address2": ("address2", "addr2", "address_line_2"),
    "city": ("city",),
    "state": ("state",),
    "zip": ("zip", "zip_code", "zip5"),
    "country": ("country",),
}
_LOOKUP = {syn: canon for canon, syns in HEADER_SYNONYMS.items() for syn in syns}


class HeaderCollision(ValueError):
    """Two delivered headers of one source map to the same canonical column."""


def map_headers(headers: Sequence[str], keep: Sequence[str] = tuple(CANONICAL)) -> list[tuple[str, str | None]]:
    """(header, canonical or None) for every delivered header; raises on collisions."""
    seen: dict[str, str] = {}
    out = []
    for h in headers:
        canon = _LOOKUP.get(h.lower())
        if canon is not None and canon not in keep:
            canon = None
        if canon is not None:
            if canon in seen:
                raise HeaderCollision(
                    f"headers {seen[canon]!r} and {h!r} both map to canonical column {canon!r}")
            seen[canon] = h
        out.append((h, canon))
    return out


def canonical_headers(headers: Column) -> Column:
    """The canonical column of every header in an array of texts, null for other headers."""
    synonyms = F.create_map(*[F.lit(text) for pair in _LOOKUP.items() for text in pair])
    return F.transform(headers, lambda h: F.try_element_at(synonyms, F.lower(h)))


def _canonical_exprs(df: DataFrame, keep: Sequence[str], null_tokens: bool) -> dict[str, Column]:
    mapping = {canon: h for h, canon in map_headers(df.columns, keep) if canon is not None}
    exprs = {}
    for canon in keep:
        if canon in mapping:
            c = F.col(f"`{mapping[canon]}`").cast("string")
            if null_tokens:
                c = text.null_tokens_to_null(c)
        else:
            c = F.lit(None).cast("string")
        exprs[canon] = c
    return exprs


def canonical_columns(df: DataFrame, keep: Sequence[str] = tuple(CANONICAL),
                      null_tokens: bool = False) -> DataFrame:
    """Select and rename the canonical columns a source has; absent ones become null text.

    With ``null_tokens`` every delivered value equal to a common null token is null first.
    """
    return df.select(*[c.alias(n) for n, c in _canonical_exprs(df, keep, null_tokens).items()])


def _rules(pad_keys: bool) -> dict:
    return {
        "hs_ceeb_code": text.padded_key if pad_keys else text.clean_key,
        "school_name": text.title_field, "address1": text.title_field,
        "address2": text.title_field, "city": text.title_field,
        "state": text.upper_field, "country": text.upper_field,
        "zip": text.clean_zip,
    }


def clean_fields(df: DataFrame, pad_keys: bool = False) -> DataFrame:
    """Apply the value rules: key clean-up, title case, upper case and ZIP clean-up."""
    rules = _rules(pad_keys)
    return df.select(*[(rules[c](c) if c in rules else F.col(c)).alias(c) for c in df.columns])


def harmonize(df: DataFrame, label: str, null_tokens: bool = False, pad_keys: bool = False,
              keep: Sequence[str] = tuple(CANONICAL),
              rules: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One source in canonical form, tagged with its ``source`` label, in one projection.

    ``rules`` gives columns a clean-up of their own in place of the usual one.
    """
    rules = _rules(pad_keys) | dict(rules or {})
    exprs = _canonical_exprs(df, keep, null_tokens)
    return df.select(F.lit(label).alias("source"),
                     *[(rules[n](c) if n in rules else c).alias(n) for n, c in exprs.items()])
