"""Spreadsheet exports (XLSX): first sheet, first row as header.

The platform exports users, works and the visit log as workbooks.  Spark has
no workbook source, so the files are listed with the ``binaryFile`` source
and each workbook is parsed on an executor (``mapInPandas``): one task per
workbook, many workbooks in parallel.  A workbook is a zip of XML parts; the
parser reads the shared strings, then streams the first sheet's rows
(``iterparse``), handling shared and inline strings, sparse cells and serial
dates, and emits text rows in batches.  Spark then casts every column to its
declared type.  Output rows carry ``source_file`` and ``source_row`` (the
1-based data row in the sheet).
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from .typed import cast_to_schema

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of spreadsheet serial dates (the 1900 date system).
SERIAL_EPOCH = datetime(1899, 12, 30)
BATCH_ROWS = 20000

# The parser runs on executors; ship this module with the function instead of
# requiring the package to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Headers of the platform's exports and the columns they map to.
WORKS_HEADERS = {"用户id": "user_id", "班级id": "class_id", "学习活动id": "activity_id",
                 "上传附件": "attachment", "最后提交时间": "submit_time"}
ROSTER_HEADERS = {"学号/工号": "student_no", "姓名": "name"}
# The users export has no usable headers: read it with ``headers=None`` (by position).


def _column_index(reference: str) -> int:
    letters = re.match(r"[A-Z]+", reference).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = sheet.get(f"{DOC_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{MAIN}si")]


def sheet_rows(content: bytes):
    """Rows of the first sheet as lists of text (None for empty cells), in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        with book.open(_first_sheet(book)) as sheet:
            for _, node in ElementTree.iterparse(sheet, events=("end",)):
                if node.tag != f"{MAIN}row":
                    continue
                cells: dict[int, str | None] = {}
                for position, cell in enumerate(node.iter(f"{MAIN}c")):
                    ref = cell.get("r")
                    col = _column_index(ref) if ref else position
                    kind = cell.get("t", "n")
                    value = cell.find(f"{MAIN}v")
                    if kind == "inlineStr":
                        cells[col] = _text(cell)
                    elif value is None or value.text is None:
                        cells[col] = None
                    elif kind == "s":
                        cells[col] = strings[int(value.text)]
                    elif kind == "e":
                        cells[col] = None
                    else:
                        cells[col] = value.text
                node.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def serial_to_text(value: str | None) -> str | None:
    """A serial date number as ``yyyy-MM-dd HH:mm:ss.SSS`` (to the millisecond), NULL if there is no such date; other text unchanged."""
    if value is None:
        return None
    try:
        days = float(value)
    except ValueError:
        return value
    try:
        moment = SERIAL_EPOCH + timedelta(milliseconds=round(days * 86_400_000))
    except (ValueError, OverflowError):
        return None
    return moment.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def _parser(columns: list[str], headers: dict[str, str] | None, time_columns: set[str]):
    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, None)
                if header is None:
                    continue
                if headers is None:
                    slots = {name: i for i, name in enumerate(columns)}
                else:
                    slots = {headers[h]: i for i, h in enumerate(header) if h in headers}
                out = []
                for number, row in enumerate(rows, start=1):
                    if not any(v not in (None, "") for v in row):
                        continue
                    record = {"source_file": path, "source_row": number}
                    for name in columns:
                        i = slots.get(name)
                        value = row[i] if i is not None and i < len(row) else None
                        record[name] = serial_to_text(value) if name in time_columns else value
                    out.append(record)
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["source_file", "source_row", *columns])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["source_file", "source_row", *columns])
    return parse


def read_workbooks(spark: SparkSession, path: str, schema: StructType,
                   headers: dict[str, str] | None = None, glob: str = "*.xlsx") -> DataFrame:
    """Typed rows of every workbook under ``path``, with ``source_file`` and ``source_row``.

    ``headers`` maps header text to a column of ``schema``; without it the
    sheet's columns are taken by position in schema order.  ``source_row``
    in ``schema`` is filled with the data row number.
    """
    columns = [f.name for f in schema.fields if f.name != "source_row"]
    time_columns = {f.name for f in schema.fields if isinstance(f.dataType, TimestampNTZType)}
    text_schema = StructType([StructField("source_file", StringType()), StructField("source_row", LongType())]
                             + [StructField(c, StringType()) for c in columns])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    text = files.mapInPandas(_parser(columns, headers, time_columns), text_schema)
    return cast_to_schema(text, schema, extra=["source_file"] + ([] if "source_row" in schema.fieldNames()
                                                                   else ["source_row"]))


def class_id_from_file(rows: DataFrame, pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """Fill ``class_id`` from the number in each row's file name (rosters come one file per class).

    ``pattern``'s first group is taken from ``source_file``; a stated
    ``class_id`` is kept, and a file name without a number leaves it NULL.
    """
    number = F.regexp_extract(F.col("source_file"), pattern, 1)
    found = F.when(number != F.lit(""), number.cast("long"))
    return rows.withColumn("class_id", F.coalesce(F.col("class_id"), found))
