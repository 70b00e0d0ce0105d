"""Text rules against hand-worked values and against Python's own string methods."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.calendar import day_lag, fiscal_year


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_follows_python(spark):
    vals = ["st. mary's", "o'neil-smith 3rd", "ÉCOLE du nord", "a1b2", "MIXED case WORDS", ""]
    assert one_col(spark, vals, text.title) == [v.title() for v in vals]


def test_title_field_blank_is_null(spark):
    assert one_col(spark, ["  ", None, " oak hs "], text.title_field) == [None, None, "Oak Hs"]


def test_zfill_cases(spark):
    vals = ["88", "", "1234567", "-12", "+7", "000088"]
    assert one_col(spark, vals, text.zfill) == [v.zfill(6) for v in vals]


def test_clean_and_padded_keys(spark):
    vals = ["88.0", "000088", "88.00", "nan", "None", ".0", " 1924.0 ", "1.05.0", None]
    assert one_col(spark, vals, text.clean_key) == ["88", "000088", "88.00", None, None, None, "1924", "1.05", None]
    assert one_col(spark, ["88.0", "  "], text.padded_key) == ["000088", None]


def test_clean_zip(spark):
    assert one_col(spark, ["50613.0", "1.05.0", ".0", " 02134 "], text.clean_zip) == ["50613", "15", None, "02134"]


def test_match_keys(spark):
    assert one_col(spark, ["A&M Acad.", "École", "---"], text.basic_key) == ["A AND M ACAD", "COLE", ""]
    assert one_col(spark, ["A&M Acad.", "Alt Lrng Ctr"], text.expanded_key) == ["A AND M ACADEMY", "ALT LRNG CENTER"]


def test_is_abbreviation(spark):
    vals = ["Oak Hs", "J.F. Kennedy High", "St Jo Academy", "Oak High", "123", None, "  "]
    assert one_col(spark, vals, text.is_abbreviation) == [True, True, True, False, False, False, False]


def test_display_names(spark):
    g = one_col(spark, ["Alt Lrng Ctr."], lambda c: text.display_name(c, text.DISPLAY_EXPANSIONS))
    e = one_col(spark, ["Alt Lrng Ctr."], lambda c: text.display_name(c, text.DISPLAY_EXPANSIONS_EXTENDED))
    assert g == ["Alternative Lrng Center."]
    assert e == ["Alternative Learning Center."]


def test_null_tokens_exact_match(spark):
    vals = ["NA", " NA", "Null", "null", "", "x"]
    assert one_col(spark, vals, text.null_tokens_to_null) == [None, " NA", "Null", None, None, "x"]


def test_fiscal_year_and_lag(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (TIMESTAMP_NTZ'2024-06-30 23:00:00', TIMESTAMP_NTZ'2024-01-01 23:00:00', TIMESTAMP_NTZ'2024-01-02 01:00:00'),
        (TIMESTAMP_NTZ'2024-07-01 00:00:00', TIMESTAMP_NTZ'2024-01-02 01:00:00', TIMESTAMP_NTZ'2024-01-01 23:00:00'),
        (NULL, NULL, NULL) AS t(d, a, b)""")
    rows = df.select(fiscal_year("d"), day_lag("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(2024, 1), (2025, -1), (None, None)]


# Alphabet mixing cased, uncased, white-space and separator characters.
_ALPHABET = st.sampled_from(list("aZé ß'-.3\t  \x1cÉxY_&"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=1, max_size=20))
def test_strip_title_zfill_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(text.strip("v"), text.title("v"), text.zfill("v")).collect()
    for v, (s, t, z) in zip(values, rows):
        assert s == v.strip()
        assert t == v.title()
        assert z == v.zfill(6)
