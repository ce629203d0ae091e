"""Reading spreadsheet workbooks (.xlsx) into a cell table on the executors.

A workbook is a zip archive of XML parts.  The decoder resolves the sheet
named in the workbook's sheet list through the workbook relationships, reads
shared, inline and rich-text strings, and places every cell by its
reference, because blank cells are simply absent from the XML.  Sheets are
parsed row by row and each row is dropped once read, so a question about the
header stops there and never unpacks the body.  A workbook is decoded inside one
task (an archive cannot be split).  Its cells are handed on before the next one
is opened once CELLS_AT_ONCE have gathered, however many files a batch holds.

Files arrive either as rows of a table with a binary `content` column or as
files in a landing folder read with Spark's binaryFile source.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

UNREADABLE = "unreadable"
NO_SHEET = "no_quarter_tab"
EMPTY = "empty"
NOT_WORKBOOK = "not_workbook"

CELLS_AT_ONCE = 20_000

WORKBOOK_SUFFIX = r"(?i)\.xlsx$"

CELL_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_text", T.StringType()),
    T.StructField("error", T.StringType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_REF = re.compile(r"^([A-Za-z]+)(\d+)$")


class WorkbookError(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_number(letters: str) -> int:
    """Column letters to a 1-based number (A is 1, AA is 27)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    """Text of a string item: a plain <t> or the runs (<r><t>) of rich text."""
    t = node.find(_q("t"))
    if t is not None:
        return t.text or ""
    return "".join((r.findtext(_q("t")) or "") for r in node.findall(_q("r")))


def _open(content: bytes | None) -> zipfile.ZipFile:
    if not content:
        raise WorkbookError(UNREADABLE)
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        z.getinfo("xl/workbook.xml")
        return z
    except (zipfile.BadZipFile, KeyError, ValueError, EOFError, OSError):
        raise WorkbookError(UNREADABLE)


def _sheet_part(z: zipfile.ZipFile, sheet_name: str) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
    except Exception:
        raise WorkbookError(UNREADABLE)
    rid = None
    for s in wb.iter(_q("sheet")):
        if s.get("name") == sheet_name:
            rid = s.get(f"{{{REL_NS}}}id")
            break
    if rid is None:
        raise WorkbookError(NO_SHEET)
    try:
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    except Exception:
        raise WorkbookError(UNREADABLE)
    for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target") or ""
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError(UNREADABLE)


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Every element of that name in a part, one at a time; each is emptied after use."""
    with z.open(part) as stream:
        for _, node in ET.iterparse(stream):
            if node.tag == _q(tag):
                yield node
                node.clear()


def _shared_strings(z: zipfile.ZipFile, used: set[int]) -> dict[int, str]:
    """The shared strings with the given numbers; reading ends with the last of them."""
    if not used:
        return {}
    items = zip(range(max(used) + 1), _elements(z, "xl/sharedStrings.xml", "si"))
    return {k: _text_of(item) for k, item in items if k in used}


def workbook_status(content: bytes | None, sheet_name: str = "Quarter") -> str | None:
    """NULL for a workbook that lists the named sheet, else the reason it cannot be used.

    Only the archive and its sheet list are read; a damaged sheet shows when
    its cells are decoded.
    """
    try:
        _sheet_part(_open(content), sheet_name)
        return None
    except WorkbookError as e:
        return e.reason


def _row_cells(row: ET.Element, rnum: int) -> Iterator[tuple[int, int, str | int]]:
    """The cells of a row; a shared string comes as its number."""
    next_col = 1
    for c in row.findall(_q("c")):
        # Cells without a reference follow the ones before them.
        m = _REF.match(c.get("r") or "")
        col, rnum = (column_number(m.group(1)), int(m.group(2))) if m else (next_col, rnum)
        next_col = col + 1
        if c.get("t") == "inlineStr":
            node = c.find(_q("is"))
            text = _text_of(node) if node is not None else None
        else:
            text = c.findtext(_q("v")) or None
            if text is not None and c.get("t") == "s":
                text = int(text)
        if text is not None:
            yield rnum, col, text


def read_sheet(content: bytes | None, sheet_name: str = "Quarter", last_row: int | None = None) -> list[tuple[int, int, str]]:
    """(row, column, text) for every non-empty cell of the named sheet.

    With `last_row`, reading stops after that row, so damage further down does
    not show.
    """
    z = _open(content)
    part = _sheet_part(z, sheet_name)
    cells, rnum = [], 0
    try:
        for row in _elements(z, part, "row"):
            rnum = int(row.get("r") or rnum + 1)
            if last_row is not None and rnum > last_row:
                break
            found = list(_row_cells(row, rnum))
            rnum = found[-1][0] if found else rnum
            cells += found
        strings = _shared_strings(z, {t for _, _, t in cells if isinstance(t, int)})
        return [(r, c, strings[t] if isinstance(t, int) else t) for r, c, t in cells]
    except Exception:
        raise WorkbookError(UNREADABLE)


def _cell_frame(out: dict[str, list]) -> pd.DataFrame:
    return pd.DataFrame({
        "file_id": pd.array(out["file_id"], dtype="Int64"),
        "dataset": out["dataset"], "path": out["path"],
        "row_num": pd.array(out["row_num"], dtype="Int32"),
        "col_num": pd.array(out["col_num"], dtype="Int32"),
        "cell_text": out["cell_text"], "error": out["error"]})


def _decode_batches(batches: Iterator[pd.DataFrame], sheet_name: str, last_row: int | None = None) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {k: [] for k in CELL_SCHEMA.fieldNames()}
        for fid, ds, path, content in zip(pdf["file_id"], pdf["dataset"], pdf["path"], pdf["content"]):
            try:
                cells = read_sheet(content, sheet_name, last_row)
                err = None
            except WorkbookError as e:
                cells, err = [], e.reason
            if err is not None:
                rows = [(None, None, None)]
            else:
                rows = cells
            for r, c, t in rows:
                out["file_id"].append(fid)
                out["dataset"].append(ds)
                out["path"].append(path)
                out["row_num"].append(r)
                out["col_num"].append(c)
                out["cell_text"].append(t)
                out["error"].append(err)
            if len(out["error"]) >= CELLS_AT_ONCE:
                yield _cell_frame(out)
                out = {k: [] for k in out}
        yield _cell_frame(out)


def _status_batches(batches: Iterator[pd.DataFrame], sheet_name: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        reasons = [r if r is not None else workbook_status(c, sheet_name) for r, c in zip(pdf["reason"], pdf["content"])]
        yield pdf.drop(columns=["content", "reason"]).assign(reason=reasons)


def is_workbook_path(path="path"):
    """True for paths ending in .xlsx, ignoring case."""
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(WORKBOOK_SUFFIX)


def decode_cells(files: DataFrame, sheet_name: str = "Quarter", last_row: int | None = None) -> DataFrame:
    """Cells of the named sheet of every .xlsx file; unreadable files give one error row.

    `files` has file_id, dataset, path and content.  Files are spread over
    tasks by file_id so decoding runs in parallel whatever the layout of the
    input, and no file is split.  `last_row` stops each sheet after that row.
    """
    wb = (files.filter(is_workbook_path("path"))
          .select("file_id", "dataset", "path", "content")
          .repartition("file_id"))
    return wb.mapInPandas(lambda it: _decode_batches(it, sheet_name, last_row), CELL_SCHEMA)


def file_status(files: DataFrame, sheet_name: str = "Quarter") -> DataFrame:
    """Per file the first reason it cannot be used, or NULL.

    Files are read once.  The content of files that need no look inside stays
    behind.
    """
    size = F.coalesce(F.octet_length("content"), F.lit(0))
    plain = F.when(~is_workbook_path("path"), NOT_WORKBOOK).when((F.col("length") == 0) | (size == 0), EMPTY)
    judged = files.select("file_id", "dataset", "path", plain.alias("reason"), F.when(plain.isNull(), F.col("content")).alias("content"))
    return judged.repartition("file_id").mapInPandas(lambda it: _status_batches(it, sheet_name), STATUS_SCHEMA)


def read_landing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Files of a landing folder as (file_id, dataset, path, modification_time, length, content).

    The dataset is the name of the file's parent folder; file_id is a stable
    hash of the path.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
          .load(folder))
    return df.select(F.xxhash64("path").alias("file_id"),
                     F.element_at(F.split("path", "/"), -2).alias("dataset"),
                     "path", F.col("modificationTime").alias("modification_time"), "length", "content")
