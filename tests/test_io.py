"""CSV and workbook round trips, header mapping and null tokens on built rows."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.harmonize import HeaderCollision, harmonize, map_headers
from tidemark.sources.csv import read_csv, write_csv
from tidemark.sources.workbooks import first_sheet_rows, read_workbooks, workbook_bytes, write_workbooks

# Invented values chosen to stress quoting: commas, quotes, line breaks, blanks, markup.
ODD_ROWS = [
    ("a,b", 'say "hi"', "line\nbreak", "", "  padded  "),
    ("", "", "", "", ""),
    ("cr\rhere", "<tag>&amp;", "tab\there", "_x0041_", "\x1cctrl"),
    ("École", "東京", "NA", "null", "None"),
]
COLS = ["c1", "c2", "c3", "c4", "c5"]


def test_csv_round_trip_keeps_text(spark, out_dir):
    df = spark.createDataFrame(ODD_ROWS, ", ".join(f"{c} string" for c in COLS)).repartition(3)
    path = write_csv(df, f"{out_dir}/csv")
    back = read_csv(spark, path, columns=COLS)
    assert sorted(map(tuple, back.collect())) == sorted(ODD_ROWS)
    assert back.where("c4 IS NULL").count() == 0


def test_csv_with_null_tokens(spark, out_dir):
    df = spark.createDataFrame([("NA", "x"), ("", "null")], "a string, b string")
    path = write_csv(df, f"{out_dir}/csv")
    got = {tuple(r) for r in read_csv(spark, path, columns=["a", "b"], null_tokens=True).collect()}
    assert got == {(None, "x"), (None, None)}


def test_workbook_bytes_round_trip():
    content = workbook_bytes(COLS, [list(r) for r in ODD_ROWS] + [[None, "x", None, None, "y"]])
    rows = first_sheet_rows(content)
    assert rows[0] == COLS
    assert [tuple(r) for r in rows[1:5]] == ODD_ROWS
    assert rows[5] == [None, "x", None, None, "y"]


def test_workbooks_roll_over_and_read_in_parallel(spark, out_dir):
    data = [(str(i), f"name {i}") for i in range(57)]
    df = spark.createDataFrame(data, "k string, v string").repartition(2)
    path = write_workbooks(df, f"{out_dir}/wb", rows_per_file=10)
    import glob
    files = glob.glob(f"{path}/*.xlsx")
    assert len(files) >= 6
    for f in files:
        with open(f, "rb") as fh:
            assert len(first_sheet_rows(fh.read())) <= 11
    back = read_workbooks(spark, path, ["k", "v"])
    assert sorted(map(tuple, back.collect())) == sorted(data)


def test_header_collision_names_both_headers():
    with pytest.raises(HeaderCollision, match="'zip'.*'ZIP5'|'ZIP5'.*'zip'"):
        map_headers(["CEEB", "zip", "ZIP5"])


def test_header_mapping_drops_unknown_columns(spark):
    df = spark.createDataFrame([(" 1843.0 ", " oak hs ", "ia", "50613.0", "NA", "2020-01-01")],
                               "ceeb_code string, school_name string, state string, zip_code string, "
                               "country string, last_verified string")
    row = harmonize(df, "E").collect()[0].asDict()
    assert row == {"source": "E", "hs_ceeb_code": "1843", "school_name": "Oak Hs", "address1": None,
                   "address2": None, "city": None, "state": "IA", "zip": "50613", "country": "NA"}
    row = harmonize(df, "E", null_tokens=True, pad_keys=True).collect()[0].asDict()
    assert row["country"] is None and row["hs_ceeb_code"] == "001843"


def test_extract_lines_numbered_exactly_across_blocks(spark, out_dir):
    from tidemark.sources.extract import read_extract_lines

    # Invented lines: uneven lengths, blanks, carriage returns and multi-byte characters.
    big = [("x" * (i % 37)) + ("\r" if i % 11 == 0 else "") + ("é東" if i % 13 == 0 else "")
           for i in range(4000)]
    contents = {"big.txt": "\n".join(big) + "\n", "small.txt": "one\n\ntwo", "blank.txt": "\n"}
    for name, text in contents.items():
        with open(f"{out_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    expected = set()
    for name, text in contents.items():
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        expected |= {(name, i + 1, v) for i, v in enumerate(parts)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_extract_lines(spark, out_dir)
        assert lines.rdd.getNumPartitions() > 10
        got = {tuple(r) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_lines_keep_their_numbers_when_splits_change(spark, tmp_path):
    """Files are cut elsewhere between planning and reading; names with blanks survive."""
    from tidemark.sources.extract import read_extract_lines
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a b+c é.txt").write_text("".join(f"line {i}\n" for i in range(20_000)))
    lines = read_extract_lines(spark, str(folder))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 20_000
    assert all(r.value == f"line {r.line_no - 1}" and r.file_name == "a b+c é.txt" for r in got)


def test_csv_fields_with_a_hash_are_bare(spark, tmp_path):
    from tidemark.sources.csv import write_csv
    write_csv(spark.createDataFrame([("#x", "y")], "a string, b string"), str(tmp_path / "out"))
    assert "a,b\n#x,y\n" in [p.read_text() for p in (tmp_path / "out").glob("part-*")]


def test_workbook_escapes_next_to_each_other():
    from tidemark.sources import workbooks
    assert workbooks._decode(workbooks._encode("_x0041_x0042_")) == "_x0041_x0042_"


def test_failed_workbook_attempts_leave_no_rows(tmp_path):
    from tidemark.sources import workbooks

    def broken_rows():
        yield from [("a", 1), ("b", 2), ("c", 3)]
        raise RuntimeError("lost")

    writer = workbooks._XlsxWriter(str(tmp_path), ["k", "v"], rows_per_file=2)
    with pytest.raises(RuntimeError):
        writer.write(broken_rows())
    writer.commit([writer.write(iter([("a", 1), ("b", 2), ("c", 3)]))])
    files = sorted(tmp_path.iterdir())
    rows = [row for f in files for row in first_sheet_rows(f.read_bytes())[1:]]
    assert rows == [["a", "1"], ["b", "2"], ["c", "3"]]


def test_own_rule_for_a_column(spark):
    df = spark.createDataFrame([("1", "oak hill", "dover")], "ceeb_code string, school_name string, city string")
    row = harmonize(df, "S", rules={"school_name": F.upper}).first()
    assert (row.school_name, row.city) == ("OAK HILL", "Dover")
