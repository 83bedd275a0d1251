"""Decode delivered spreadsheet files into typed sheet rows, in parallel across files.

Files are listed with Spark's ``binaryFile`` source and decoded inside
``mapInPandas`` tasks, one file at a time per task, so a folder of thousands
of workbooks is spread over the cluster. The decoded shape is
``sheet_rows(path, modified, sheet_idx, sheet, row, date1904, cells)`` where
``cells`` is padded to the sheet's width and each cell is
``(kind, text, num)``: ``kind`` is ``empty``, ``text``, ``number``, ``date``,
``boolean`` or ``error``; ``text`` renders whole numbers as ``123.0`` and
empty cells as ``''``; ``num`` holds the value of number and date cells.

Two containers are read: zipped XML workbooks (``.xlsx``) and the older
binary compound-document workbooks (``.xls``, see :mod:`pricelens.sources.biff`).
Unreadable files yield no rows and are reported by :func:`decode_errors`.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.workbooks_common import BUILTIN_DATE_FORMATS, EMPTY, is_date_format, pad_grid, render_number

SHEET_ROWS_SCHEMA = (
    "path string, modified timestamp, sheet_idx int, sheet string, row int, date1904 boolean, "
    "cells array<struct<kind:string,text:string,num:double>>, error string"
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def decode_xlsx(data: bytes) -> list[tuple[str, bool, list[list[tuple]]]]:
    """Sheets of a zipped XML workbook: ``(name, date1904, rows)``."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
    date_styles: set[int] = set()
    if "xl/styles.xml" in z.namelist():
        st = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.iterfind("m:numFmts/m:numFmt", _NS)}
        xfs = st.find("m:cellXfs", _NS)
        for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and is_date_format(custom[fid])):
                date_styles.add(i)
    sheets = []
    for sh in wb.iterfind("m:sheets/m:sheet", _NS):
        target = targets[sh.get(f"{{{_NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        ws = ET.fromstring(z.read(target))
        grid: dict[int, dict[int, tuple]] = {}
        for row in ws.iterfind("m:sheetData/m:row", _NS):
            r = int(row.get("r")) - 1
            cells = grid.setdefault(r, {})
            for pos, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                col = _col_index(ref) if ref else pos
                t = c.get("t", "n")
                v = c.find("m:v", _NS)
                raw = v.text if v is not None else None
                if t == "s" and raw is not None:
                    cells[col] = ("text", shared[int(raw)], None)
                elif t == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    cells[col] = ("text", _text_of(is_) if is_ is not None else "", None)
                elif t == "str":
                    cells[col] = ("text", raw or "", None)
                elif t == "b" and raw is not None:
                    cells[col] = ("boolean", raw, float(raw))
                elif t == "e":
                    cells[col] = ("error", raw or "", None)
                elif raw is not None:
                    num = float(raw)
                    kind = "date" if int(c.get("s", "0")) in date_styles else "number"
                    cells[col] = (kind, render_number(num), num)
                else:
                    # A cell element without a value is a blank cell of the sheet.
                    cells[col] = EMPTY
        sheets.append((sh.get("name"), date1904, pad_grid(grid)))
    return sheets


def decode_workbook(data: bytes) -> list[tuple[str, bool, list[list[tuple]]]]:
    """Sheets of a workbook in either container, recognised by its signature."""
    if data[:4] == b"PK\x03\x04":
        return decode_xlsx(data)
    if data[:8] == b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1":
        from pricelens.sources.biff import decode_xls

        return decode_xls(data)
    raise ValueError("not a workbook")


def _decode_partition(batches: Iterator[pd.DataFrame], root: str, only_sheet: str | None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
            rel = relative_path(path, root) if root else path
            try:
                sheets = decode_workbook(bytes(content))
            except Exception as exc:  # an unreadable file is reported, not fatal
                out.append((rel, modified, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            for idx, (name, d1904, rows) in enumerate(sheets):
                if only_sheet is not None and name != only_sheet:
                    continue
                for r, cells in enumerate(rows):
                    out.append((rel, modified, idx, name, r, d1904,
                                [{"kind": k, "text": t, "num": n} for k, t, n in cells], None))
        yield pd.DataFrame(out, columns=["path", "modified", "sheet_idx", "sheet", "row", "date1904", "cells", "error"])


def decode_files(files: DataFrame, root: str = "", only_sheet: str | None = None) -> DataFrame:
    """Decode a ``binaryFile`` frame (``path, modificationTime, content``) into
    sheet rows plus an ``error`` column (set on one row per unreadable file).
    Paths are made relative to the parent of the folder ``root``;
    ``only_sheet`` keeps one named sheet."""
    src = files.select("path", "modificationTime", "content")
    return src.mapInPandas(lambda it: _decode_partition(it, root, only_sheet), SHEET_ROWS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, only_sheet: str | None = None) -> DataFrame:
    """All workbooks under ``folder`` (recursively) as decoded sheet rows, with
    paths relative to ``folder``'s parent so they read ``<drop>/<date>/<file>``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xls*")
        .load(folder)
    )
    return decode_files(files, folder, only_sheet)


def relative_path(path: str, folder: str) -> str:
    """``path`` (a file URI under ``folder``) relative to ``folder``'s parent."""
    plain = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    if plain.startswith(base + "/"):
        return base.rsplit("/", 1)[-1] + plain[len(base):]
    return path


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows without the error column, in the ``sheet_rows`` shape."""
    return decoded.where(F.col("error").isNull()).drop("error")


def decode_errors(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", "modified", "error")
