"""Case workbooks (.xlsx) from a folder of exports, read in parallel with the standard library.

Spark has no spreadsheet source. Each workbook file is read whole by one task
(``binaryFile``), unzipped with ``zipfile`` and its sheets' XML parsed row by row
with ``xml.etree``; cells come out as text rows, and Spark then names the columns
by each sheet's own header row, as for the adverse-event extracts.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
SHEETS = ["Reports", "Drugs", "Reactions"]
# Columns of each sheet that are read as numbers; all others stay text.
NUMERIC_COLUMNS = {"Body weight (kg)"}
# Sheet rows that a task holds at once.
BATCH_ROWS = 10_000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _elements(z: zipfile.ZipFile, path: str, parent: str, tag: str) -> Iterator[ET.Element]:
    """The ``tag`` elements of ``parent``, each dropped once the next is read."""
    with z.open(path) as f:
        holder = None
        for event, el in ET.iterparse(f, ("start", "end")):
            if event == "start" and el.tag == f"{{{NS['m']}}}{parent}":
                holder = el
            elif event == "end" and el.tag == f"{{{NS['m']}}}{tag}":
                yield el
                holder.clear()


def workbook_rows(content: bytes, wanted: list[str]) -> Iterator[tuple[str, int, list]]:
    """(sheet, row number, cell texts) for the wanted sheets of one .xlsx file."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "sst", "si")]
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
    for sh in wb.find("m:sheets", NS).findall("m:sheet", NS):
        name = sh.get("name")
        if name not in wanted:
            continue
        target = targets[sh.get(f"{{{NS['r']}}}id")].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        for row in _elements(z, path, "sheetData", "row"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", NS):
                t = c.get("t")
                if t == "inlineStr":
                    v = _text(c)
                else:
                    ve = c.find("m:v", NS)
                    v = None if ve is None else ve.text
                    if t == "s" and v is not None:
                        v = shared[int(v)]
                cells[_col_index(c.get("r"))] = v
            width = max(cells) + 1 if cells else 0
            yield name, int(row.get("r")), [cells.get(i) for i in range(width)]


def read_workbook_cells(spark: SparkSession, folder: str, sheets: list[str] = SHEETS) -> DataFrame:
    """Long table (file_name, sheet, row_no, cells) of every workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for rows in batched(workbook_rows(content, sheets), BATCH_ROWS):
                    yield pd.DataFrame([(path, *row) for row in rows], columns=["file_name", "sheet", "row_no", "cells"])

    return files.mapInPandas(run, "file_name string, sheet string, row_no int, cells array<string>")


def read_case_workbooks(spark: SparkSession, folder: str, sheets: list[str] = SHEETS) -> dict[str, DataFrame]:
    """The Reports, Drugs and Reactions sheets of all workbooks, columns named by their headers."""
    cells = read_workbook_cells(spark, folder, sheets).cache()
    out = {}
    for sheet in sheets:
        part = cells.where(F.col("sheet") == sheet)
        heads = part.where(F.col("row_no") == 1).select("file_name", F.col("cells").alias("header"))
        names = []
        for r in heads.select("header").distinct().collect():  # one header per distinct layout
            for n in r["header"]:
                if n is not None and n not in names:
                    names.append(n)
        data = part.where(F.col("row_no") > 1).join(heads, "file_name")
        cols = []
        for n in names:
            v = F.get(F.col("cells"), F.array_position("header", F.lit(n)).cast("int") - 1)
            cols.append((v.cast("double") if n in NUMERIC_COLUMNS else v).alias(n))
        out[sheet] = data.select(*cols)
    return out
