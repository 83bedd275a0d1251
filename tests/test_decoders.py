"""Decoders inside Spark tasks: unreadable files are reported, DBF records
decode with their code page, deleted records are skipped (bytes made up here)."""

import datetime as dt
import struct
from decimal import Decimal

from pricelens.sources import workbooks

FILES = "path string, modificationTime timestamp, content binary"
T0 = dt.datetime(2026, 12, 1, 8)


def _dbf_bytes() -> bytes:
    fields = [("NAME", "C", 12, 0), ("PRICERUB", "N", 10, 2), ("PRICEDATA", "D", 8, 0)]
    rec_len = 1 + sum(f[2] for f in fields)
    hlen = 32 + 32 * len(fields) + 1
    head = struct.pack("<BBBBIHH", 3, 126, 12, 31, 3, hlen, rec_len) + b"\x00" * 17 + b"\x65" + b"\x00\x00"
    for name, ftype, length, dec in fields:
        head += name.encode().ljust(11, b"\x00") + ftype.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    head += b"\x0d"
    recs = [
        b" " + "Юг-7".encode("cp866").ljust(12) + b"     99.50" + b"20261201",
        b"*" + b"gone".ljust(12) + b"      1.00" + b"20261201",
        b" " + b"North".ljust(12) + b"          " + b"        ",
    ]
    return head + b"".join(recs) + b"\x1a"


def test_date_formatted_numbers_are_not_prices():
    assert workbooks.is_date_format("dd.mm.yyyy") and workbooks.is_date_format("[$-409]h:mm AM/PM")
    assert not workbooks.is_date_format("0.00") and not workbooks.is_date_format('"d"0.00')
