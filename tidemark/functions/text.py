"""Text rules for directory data, written as native Column expressions.

The rules follow Python's string semantics where the directory tooling depends on them
(white space, title case, zero fill), so that results agree with files produced by
ordinary scripting tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four information separators that Python also strips.
WS_CLASS = r"[\s\x1c-\x1f]"
_TRIM_RE = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"
_WS_RUN_RE = rf"(?U){WS_CLASS}+"
# Split point after every character that is neither upper-, lower- nor title-case.
_AFTER_UNCASED_RE = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"

# Values that common spreadsheet and CSV tools read as missing (pandas' default list).
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")

# Key texts that mean "no key" after cleaning.
MISSING_KEY_TEXTS = ("nan", "None", "")

# Whole-word expansions used for the fuzzy matching key.
MATCH_EXPANSIONS = {
    "ACAD": "ACADEMY", "SCH": "SCHOOL", "INST": "INSTITUTE", "CTR": "CENTER",
    "CTRS": "CENTERS", "COLL": "COLLEGE", "CLG": "COLLEGE", "UNIV": "UNIVERSITY",
    "COMM": "COMMUNITY", "COMMU": "COMMUNITY",
}
# Whole-word expansions for display names: the matching ones plus two more words.
DISPLAY_EXPANSIONS = {**MATCH_EXPANSIONS, "ALT": "ALTERNATIVE", "MLTRY": "MILITARY"}
# The extended display dictionary also spells out "learning".
DISPLAY_EXPANSIONS_EXTENDED = {**DISPLAY_EXPANSIONS, "LRN": "LEARNING", "LRNG": "LEARNING"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip``)."""
    return F.regexp_replace(_c(col), _TRIM_RE, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip, then turn the empty string into null."""
    return F.nullif(strip(col), F.lit(""))


def null_tokens_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for values exactly equal (untrimmed, case-sensitive) to a null token."""
    c = _c(col)
    return F.when(~c.isin(*tokens), c)


def title(col: Column | str) -> Column:
    """Python ``str.title``: a cased letter is upper-case after an uncased character."""
    pieces = F.split(_c(col), _AFTER_UNCASED_RE)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def zfill(col: Column | str, width: int = 6) -> Column:
    """Python ``str.zfill``: pad with '0' after an optional sign, never truncate."""
    c = _c(col)
    signed = c.startswith("+") | c.startswith("-")
    return (F.when(F.length(c) >= width, c)
            .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, width), width - 1, "0")))
            .otherwise(F.lpad(c, width, "0")))


def clean_key(col: Column | str) -> Column:
    """Trim, drop one trailing '.0', then null for 'nan', 'None' and ''."""
    k = F.regexp_replace(strip(col), r"\.0$", "")
    return F.when(~k.isin(*MISSING_KEY_TEXTS), k)


def padded_key(col: Column | str, width: int = 6) -> Column:
    """``clean_key`` zero-filled to ``width``; null stays null."""
    return zfill(clean_key(col), width)


def clean_zip(col: Column | str) -> Column:
    """Trim, remove every literal '.0', and turn '' into null."""
    return F.nullif(F.replace(strip(col), F.lit(".0"), F.lit("")), F.lit(""))


def title_field(col: Column | str) -> Column:
    """Names, addresses and cities: strip, blank to null, title case."""
    return title(blank_to_null(col))


def upper_field(col: Column | str) -> Column:
    """States and countries: strip, blank to null, upper case."""
    return F.upper(blank_to_null(col))


def basic_key(col: Column | str) -> Column:
    """Fuzzy-matching key: upper case, '&' as AND, non-alphanumerics as spaces, one space."""
    s = strip(col)
    k = F.replace(F.upper(s), F.lit("&"), F.lit(" AND "))
    k = F.regexp_replace(k, r"(?U)[^A-Z0-9\s\x1c-\x1f]", " ")
    k = strip(F.regexp_replace(k, _WS_RUN_RE, " "))
    return F.when(s != "", k)


def expand_words(key: Column, mapping: dict[str, str]) -> Column:
    """Replace whole space-separated tokens of a key through ``mapping``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    tokens = F.split(key, " ")
    return F.array_join(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t)), " ")


def expanded_key(col: Column | str) -> Column:
    """``basic_key`` with the matching abbreviations spelled out."""
    k = basic_key(col)
    return F.when(k.isNotNull(), expand_words(k, MATCH_EXPANSIONS))


def is_abbreviation(col: Column | str) -> Column:
    """True for names that look abbreviated.

    1 to 5 ASCII letters in all, two or more dots, or at least 60% of the maximal ASCII
    letter runs no longer than two letters. Null or blank names are not abbreviations.
    """
    c = _c(col)
    letters = F.regexp_count(c, F.lit("[A-Za-z]"))
    dots = F.regexp_count(c, F.lit(r"\."))
    runs = F.regexp_extract_all(c, F.lit("[A-Za-z]+"), 0)
    short = F.size(F.filter(runs, lambda r: F.length(r) <= 2))
    n = F.size(runs)
    test = (letters.between(1, 5)) | (dots >= 2) | ((n > 0) & (short * 5 >= n * 3))
    return F.when(c.isNull() | (strip(c) == ""), F.lit(False)).otherwise(test)


def display_name(col: Column | str, mapping: dict[str, str]) -> Column:
    """Display form: upper case, expand whole words, collapse spaces, title case."""
    s = F.upper(strip(col))
    for short, full in mapping.items():
        s = F.regexp_replace(s, rf"(?<![\p{{L}}\p{{N}}_]){short}(?![\p{{L}}\p{{N}}_])", full)
    s = strip(F.regexp_replace(s, _WS_RUN_RE, " "))
    return title(s)


def changed(a: Column | str, b: Column | str) -> Column:
    """Audit flag: the two texts differ, null counting as ''."""
    return F.coalesce(_c(a), F.lit("")) != F.coalesce(_c(b), F.lit(""))
