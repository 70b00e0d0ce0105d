"""Workbooks with unknown headers: mapping, rejection and cleaned rows, over small files built here."""

from pathlib import Path

from tidemark.plans.workbook_delivery import load_workbook_delivery
from tidemark.sources.workbooks import workbook_bytes

FILES = {
    "plain.xlsx": (["CEEB_CD", "HS_NAME", "Remarks", "ZIP5"], [["000001", "NORTH HIGH", "x", "12345.0"], [], ["2"]]),
    "turned.xlsx": (["country", None, "Name", "Ceeb"], [["us", "x", " east academy ", "1843.0"]]),
    "only_headers.xlsx": (["ceeb_code", "city"], []),
    "no_code.xlsx": (["name", "city"], [["West High", "Rome"]]),
    "two_names.xlsx": (["ceeb", "name", "HS_NAME"], [["000009", "West High", "West"]]),
}


def test_workbooks_load_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for name, (header, rows) in FILES.items():
        (folder / name).write_bytes(workbook_bytes(header, rows))
    whole = workbook_bytes(["ceeb", "name"], [[f"{i:06}", f"School {i * i}"] for i in range(30_000)])
    (folder / "cut_short.xlsx").write_bytes(whole[:len(whole) // 2])
    damaged = bytearray(whole)  # so that the rows before the damage can still be read
    damaged[len(whole) * 3 // 4] ^= 0xFF
    (folder / "damaged.xlsx").write_bytes(damaged)

    paths = load_workbook_delivery(spark, str(folder), str(tmp_path / "out"))
    listed = {Path(r.workbook).name: r for r in spark.read.parquet(paths["workbooks"]).collect()}
    assert listed.keys() == {*FILES, "cut_short.xlsx", "damaged.xlsx"}
    assert listed["turned.xlsx"].headers == ["country", None, "Name", "Ceeb"]
    assert listed["turned.xlsx"].columns == ["country", None, "school_name", "hs_ceeb_code"]
    reasons = {name: r.rejected_because for name, r in listed.items() if r.rejected_because}
    assert reasons.pop("cut_short.xlsx").startswith("not a readable workbook")
    assert reasons.pop("damaged.xlsx").startswith("not a readable workbook")
    assert reasons == {"no_code.xlsx": "no header for hs_ceeb_code", "two_names.xlsx": "several headers for school_name"}

    schools = spark.read.parquet(paths["schools"])
    assert sorted(map(tuple, schools.select("school_name", "zip", "country").collect()), key=str) == [
        ("East Academy", None, "US"), ("North High", "12345", None), (None, None, None), (None, None, None)]


def test_an_empty_sheet_is_listed(spark, tmp_path):
    (tmp_path / "empty.xlsx").write_bytes(workbook_bytes([], []))
    paths = load_workbook_delivery(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.read.parquet(paths["workbooks"]).first().rejected_because == "no header for hs_ceeb_code"
    assert spark.read.parquet(paths["schools"]).isEmpty()
