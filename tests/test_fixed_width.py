"""Fixed-width parsing: layouts, routing, clean-up and odd lines."""

from tidemark.operators.fixed_width import parse_records


def pad(*parts):
    """Concatenate (text, width) pairs, padding each to its width."""
    return "".join(t.ljust(w) for t, w in parts)


def us_line(code, name, a1, a2, city, state, zip_code, trailer):
    return pad((code, 6), (name, 50), (a1, 100), (a2, 180), (city, 50), (state, 2), (zip_code, 51)) + trailer


def intl_line(code, name, a1, a2, a3, city, state, zip_code, trailer):
    return pad((code, 6), (name, 50), (a1, 100), (a2, 80), (a3, 100), (city, 61), (state, 32),
               (zip_code, 10), (trailer, 11))


def parse(spark, values, split=True):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [tuple(r) for r in parse_records(df, split_address=split).collect()]


def test_us_and_international_records(spark):
    lines = [
        "\ufeff" + us_line("1843", "Oak High", "1 Main St", "Unit 2", "Dover", "DE", "19901", "US PUBLIC EXTRA"),
        intl_line("A1", "École Nord", "Rue 1", "", "Block B", "Paris", "IDF", "75001", "FR PRIVATE") + "\r",
    ]
    got = parse(spark, lines)
    assert got[0] == ("001843", "Oak High", "1 Main St", "Unit 2", "Dover", "DE", "19901", "US", "PUBLIC")
    assert got[1] == ("0000A1", "École Nord", "Rue 1", "Block B", "Paris", "IDF", "75001", "FR", "PRIVATE")


def test_blank_short_and_stateless_lines(spark):
    lines = ["   ", "", "88", us_line("5", "X", "", "", "C", "", "12345", "US PUBLIC")]
    got = parse(spark, lines)
    assert got[0] == ("000088", "", "", "", "", "", "", "", "")
    # A US trailer with a blank state routes to the international layout, so the ZIP at
    # offset 388 falls inside the wider international city field.
    code, city, country = got[1][0], got[1][4], got[1][7]
    assert code == "000005" and city.startswith("C") and city.endswith("12345") and country == "US"


def test_single_address_layout(spark):
    line = us_line("123456", "Oak", "1 Main St", "Unit 2", "Dover", "DE", "19901", "US PUBLIC")
    got = parse(spark, [line], split=False)
    assert got == [("123456", "Oak", "1 Main St" + " " * 91 + "Unit 2", "Dover", "DE", "19901", "US", "PUBLIC")]
