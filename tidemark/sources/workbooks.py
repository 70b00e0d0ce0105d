"""Spreadsheet workbooks (.xlsx) read and written on the executors.

Writing goes through a Python data source: every task writes its own workbooks straight
to the target folder, starting a new file whenever a sheet would exceed the sheet row
limit, so no workbook is ever assembled on the driver. Reading lists the folder with the
binary-file source and parses each workbook in a task of its own, as a zip archive cannot be
split. Sheets are read and written row by row and never held in memory.

Only cell values are handled: one sheet, text cells, a header row.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import closing
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# Ship this module with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROW_LIMIT = 1_048_576          # rows per sheet, header included
SHEET_BYTE_LIMIT = 1 << 30           # a longer sheet would need an extended archive, which not all programs read
FORMAT_NAME = "tidemark_xlsx"
_BATCH_ROWS = 10_000

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Characters XML 1.0 cannot carry (and the carriage return, which XML parsers turn into a
# line feed); spreadsheets store them as _xHHHH_ escapes.
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\r\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<workbook xmlns="{_NS}" xmlns:r="{_REL_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')


def _encode(value: str) -> str:
    value = re.sub(r"_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", value)
    value = _ILLEGAL.sub(lambda m: f"_x{ord(m.group()):04X}_", value)
    return escape(value)


def _decode(value: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), value)


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _row_xml(r: int, values) -> str:
    cells = []
    for c, v in enumerate(values):
        if v is None:
            continue
        cells.append(f'<c r="{column_letters(c)}{r}" t="inlineStr"><is><t xml:space="preserve">'
                     f'{_encode(str(v))}</t></is></c>')
    return f'<row r="{r}">{"".join(cells)}</row>'


class WorkbookFile:
    """A one-sheet workbook written to ``out`` row by row, as text cells. None leaves a cell empty."""

    def __init__(self, out, header: list[str]):
        self._zip = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK)
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w")
        self.rows = self.size = 0
        self._write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<worksheet xmlns="{_NS}"><sheetData>{_row_xml(1, header)}')

    def _write(self, xml: str) -> None:
        self.size += self._sheet.write(xml.encode())

    def add(self, values) -> None:
        self.rows += 1
        self._write(_row_xml(self.rows + 1, values))

    def close(self) -> None:
        self._write("</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()


def workbook_bytes(header: list[str], rows) -> bytes:
    """A one-sheet workbook: header row, then ``rows`` as text cells (None stays empty)."""
    out = io.BytesIO()
    with closing(WorkbookFile(out, header)) as workbook:
        for row in rows:
            workbook.add(row)
    return out.getvalue()


def _text_of(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _decode("".join(t.text or "" for t in cell.iter(f"{{{_NS}}}t")))
    v = cell.find(f"{{{_NS}}}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return _decode(v.text)


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet in turn, as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find(f"{{{_NS}}}sheets")[0]
        rid = first.get(f"{{{_REL_NS}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_decode("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t"))) for si in sst]
        with z.open(sheet_path) as sheet:
            rows = None
            for event, element in ET.iterparse(sheet, events=("start", "end")):
                if event == "start" and element.tag == f"{{{_NS}}}sheetData":
                    rows = element
                elif event == "end" and element.tag == f"{{{_NS}}}row":
                    yield _cells(element, shared)
                    rows.clear()


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    return list(sheet_rows(content))


def _cells(row, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for i, cell in enumerate(row.findall(f"{{{_NS}}}c")):
        ref = cell.get("r")
        cells[_column_index(ref) if ref else i] = _text_of(cell, shared)
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


# ---------------------------------------------------------------- writing

def _filesystem(path: str):
    """The file system of ``path`` and the path in it. Hadoop's names s3a and s3n stand for s3."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", path))


class _Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class _XlsxWriter(DataSourceWriter):
    """Writes files to a hidden folder of this run; only those of committed tasks move to the target.

    So a task that fails half-way and runs again, or runs twice, leaves no rows behind.
    """

    def __init__(self, path: str, header: list[str], rows_per_file: int):
        self.path = path
        self.header = header
        self.rows_per_file = rows_per_file
        self.unpublished = f"_unpublished-{uuid.uuid4().hex}"

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        filesystem, base = _filesystem(self.path)
        filesystem.create_dir(f"{base}/{self.unpublished}", recursive=True)
        run = uuid.uuid4().hex[:8]
        rows, files = iter(iterator), []
        row = next(rows, None)
        while row is not None or not files:
            files.append(f"part-{part:05d}-{len(files):03d}-{run}.xlsx")
            with (filesystem.open_output_stream(f"{base}/{self.unpublished}/{files[-1]}") as out,
                  closing(WorkbookFile(out, self.header)) as workbook):
                while row is not None and workbook.rows < self.rows_per_file and workbook.size < SHEET_BYTE_LIMIT:
                    workbook.add(row)
                    row = next(rows, None)
        return _Written(files)

    def commit(self, messages):
        filesystem, base = _filesystem(self.path)
        for message in messages:
            for name in message.files if message else []:
                filesystem.move(f"{base}/{self.unpublished}/{name}", f"{base}/{name}")
        self._drop_unpublished(filesystem, base)

    def abort(self, messages):
        self._drop_unpublished(*_filesystem(self.path))

    def _drop_unpublished(self, filesystem, base: str) -> None:
        folder = f"{base}/{self.unpublished}"
        if filesystem.get_file_info(folder).type.name == "Directory":
            filesystem.delete_dir(folder)


class XlsxDataSource(DataSource):
    """``df.write.format("tidemark_xlsx").option("path", ...)``: one sheet per file."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def writer(self, schema, overwrite):
        rows = int(self.options.get("rowsPerFile", SHEET_ROW_LIMIT - 1))
        return _XlsxWriter(self.options["path"], [f.name for f in schema.fields], min(rows, SHEET_ROW_LIMIT - 1))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(XlsxDataSource)


def write_workbooks(df: DataFrame, path: str, rows_per_file: int = SHEET_ROW_LIMIT - 1) -> str:
    """Write ``df`` as workbooks below ``path`` (a new folder), cells as text.

    Each task writes its own files; none holds more than ``rows_per_file`` data rows, and
    never more than the sheet limit. Nulls are written as empty cells.
    """
    register(df.sparkSession)
    text_df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (text_df.write.format(FORMAT_NAME).mode("append")
     .option("path", path).option("rowsPerFile", str(rows_per_file)).save())
    return path


# ---------------------------------------------------------------- reading

def read_workbooks(spark: SparkSession, path: str, columns: list[str], empty_as_null: bool = True,
                   glob: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``path``: first sheet, first row as header, cells as text.

    ``columns`` names the expected headers; a workbook's columns are matched by header
    text, and headers it lacks come back null. Empty cells are null, or '' when
    ``empty_as_null`` is false.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                rows = sheet_rows(bytes(content))
                header = [h if h is not None else "" for h in next(rows, [])]
                where = {h: i for i, h in enumerate(header)}
                at = [where.get(c) for c in columns]
                empty = [None if i is None or empty_as_null else "" for i in at]
                while some := list(itertools.islice(rows, _BATCH_ROWS)):
                    yield pd.DataFrame([[e if i is None or i >= len(r) or r[i] is None else r[i]
                                         for i, e in zip(at, empty)] for r in some], columns=columns, dtype=object)

    return _workbook_files(spark, path, glob).select("content").mapInPandas(parse, schema)


def _workbook_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def read_sheets(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every row of the first sheets below ``path``, for workbooks whose headers aren't known.

    The result has ``workbook`` (its path), ``row`` (from 1), ``headers`` (the texts of the first row), ``cells`` and
    ``problem``. Each workbook has a row 1, even if its sheet is empty. Where a file can't be read, or only in part,
    the last row says why in ``problem`` and has no cells.
    """
    schema = pa.schema([("workbook", pa.string()), ("row", pa.int64()), ("headers", pa.list_(pa.string())),
                        ("cells", pa.list_(pa.string())), ("problem", pa.string())])

    def sheet(workbook: str, content: bytes) -> Iterator[tuple]:
        headers, n = [], 0
        try:
            for n, cells in enumerate(sheet_rows(content), 1):
                headers = cells if n == 1 else headers
                yield workbook, n, headers, cells, None
            if n == 0:
                yield workbook, 1, [], [], None
        except (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, StopIteration, TypeError, ValueError,
                EOFError, RuntimeError) as e:
            yield workbook, n + 1, headers, None, f"not a readable workbook: {type(e).__name__}"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook, content in zip(*batch.columns):
                rows = sheet(workbook.as_py(), content.as_py())
                while some := list(itertools.islice(rows, _BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)],
                                                     schema=schema)

    return _workbook_files(spark, path, glob).select("path", "content").mapInArrow(
        parse, "workbook string, row long, headers array<string>, cells array<string>, problem string")
