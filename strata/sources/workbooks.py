"""Spreadsheet workbooks (``.xlsx``) read as rows of text cells.

Each workbook is parsed by one task (a workbook is one zip of XML parts);
workbooks are spread over tasks. Cells come out as text in column order:
shared strings, inline strings and numbers as written; an empty or missing
cell is null, and every row of a sheet has the sheet's width.
"""

from __future__ import annotations

import re
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def column_index(ref: str) -> int:
    """``'A1'`` → 0, ``'AB7'`` → 27."""
    letters = re.match(r"[A-Z]+", ref.upper()).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def workbook_rows(name: str, data: bytes):
    """Yield ``(file, sheet, row, cells)`` for every row of every sheet of one workbook."""
    import io
    import xml.etree.ElementTree as ET

    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml"))
                      .iter(f"{_MAIN}si")]
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship")}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter(f"{_MAIN}sheet"):
            target = rels[sheet.get(f"{_REL}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(z.read(part))
            rows = []
            width = 0
            for row_el in root.iter(f"{_MAIN}row"):
                values = {}
                for pos, c in enumerate(row_el.iter(f"{_MAIN}c")):
                    ref = c.get("r")
                    col = column_index(ref) if ref else pos
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        is_el = c.find(f"{_MAIN}is")
                        value = _text(is_el) if is_el is not None else None
                    else:
                        value = v.text if v is not None else None
                    if value is not None:
                        values[col] = value
                width = max(width, max(values) + 1 if values else 0)
                rows.append((int(row_el.get("r")), values))
            for r, values in rows:
                yield (name, sheet.get("name"), r, [values.get(i) for i in range(width)])


def _parse_batches(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend(workbook_rows(path.rsplit("/", 1)[-1], bytes(content)))
        yield pd.DataFrame(out, columns=["file", "sheet", "row", "cells"])


def read_workbooks(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """``(file, sheet, row, cells)`` for every sheet row of every workbook below ``root``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(root).select("path", "content"))
    return files.mapInPandas(_parse_batches, CELL_SCHEMA)
