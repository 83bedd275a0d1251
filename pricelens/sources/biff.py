"""Value-only reader of binary workbooks (``.xls``): an OLE2 compound document
holding a BIFF8 ``Workbook`` stream.

Only what price lists need is read: sheet names, the workbook's date epoch,
cell values and whether a number is date-formatted. Layout, fonts and
formulas' expressions are skipped (a formula's cached result is its value).
"""

from __future__ import annotations

import struct

from pricelens.sources.workbooks_common import BUILTIN_DATE_FORMATS, EMPTY, is_date_format, pad_grid, render_number

_FREE, _END = 0xFFFFFFFF, 0xFFFFFFFE


class CompoundFile:
    """Streams of an OLE2 compound document, by name."""

    def __init__(self, data: bytes):
        if data[:8] != b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1":
            raise ValueError("not a compound document")
        self.data = data
        self.sec = 1 << struct.unpack_from("<H", data, 0x1E)[0]
        self.minisec = 1 << struct.unpack_from("<H", data, 0x20)[0]
        n_fat, first_dir = struct.unpack_from("<II", data, 0x2C)
        self.cutoff, first_minifat, n_minifat, first_difat, n_difat = struct.unpack_from("<IIIII", data, 0x38)
        difat = list(struct.unpack_from("<109I", data, 0x4C))
        nxt = first_difat
        per = self.sec // 4
        for _ in range(n_difat):
            if nxt in (_END, _FREE):
                break
            entries = struct.unpack_from(f"<{per}I", data, self._off(nxt))
            difat.extend(entries[:-1])
            nxt = entries[-1]
        fat: list[int] = []
        for s in difat[:n_fat]:
            if s in (_FREE, _END):
                continue
            fat.extend(struct.unpack_from(f"<{per}I", data, self._off(s)))
        self.fat = fat
        dir_data = self._chain(first_dir)
        self.entries = {}
        root_start = root_size = 0
        for i in range(len(dir_data) // 128):
            e = dir_data[i * 128:(i + 1) * 128]
            name_len = struct.unpack_from("<H", e, 64)[0]
            kind = e[66]
            start, size = struct.unpack_from("<II", e, 116)
            name = e[: max(name_len - 2, 0)].decode("utf-16-le", errors="replace")
            if kind == 5:
                root_start, root_size = start, size
            elif kind == 2:
                self.entries[name] = (start, size)
        self.ministream = self._chain(root_start)[:root_size] if root_size else b""
        self.minifat: list[int] = []
        if n_minifat:
            raw = self._chain(first_minifat)
            self.minifat = list(struct.unpack_from(f"<{len(raw) // 4}I", raw, 0))

    def _off(self, sector: int) -> int:
        return (sector + 1) * self.sec

    def _chain(self, start: int) -> bytes:
        out, s, seen = [], start, 0
        while s not in (_END, _FREE) and s < len(self.fat) and seen <= len(self.fat):
            off = self._off(s)
            out.append(self.data[off:off + self.sec])
            s = self.fat[s]
            seen += 1
        return b"".join(out)

    def stream(self, name: str) -> bytes:
        start, size = self.entries[name]
        if size < self.cutoff:
            out, s, seen = [], start, 0
            while s not in (_END, _FREE) and s < len(self.minifat) and seen <= len(self.minifat):
                out.append(self.ministream[s * self.minisec:(s + 1) * self.minisec])
                s = self.minifat[s]
                seen += 1
            return b"".join(out)[:size]
        return self._chain(start)[:size]


class _Segments:
    """Reader over a record's data and its CONTINUE records, where a string's
    characters may restart in a new segment with a fresh encoding flag."""

    def __init__(self, parts: list[bytes]):
        self.parts, self.i, self.pos = parts, 0, 0

    def _ensure(self):
        while self.i < len(self.parts) and self.pos >= len(self.parts[self.i]):
            self.i += 1
            self.pos = 0

    def take(self, n: int) -> bytes:
        out = b""
        while n > 0:
            self._ensure()
            part = self.parts[self.i]
            chunk = part[self.pos:self.pos + n]
            out += chunk
            self.pos += len(chunk)
            n -= len(chunk)
        return out

    def u8(self) -> int:
        return self.take(1)[0]

    def u16(self) -> int:
        return struct.unpack("<H", self.take(2))[0]

    def u32(self) -> int:
        return struct.unpack("<I", self.take(4))[0]

    def chars(self, count: int, high: bool) -> str:
        out = []
        while count > 0:
            if self.i < len(self.parts) and self.pos >= len(self.parts[self.i]):
                # Characters continue in the next segment, which restates the encoding.
                self._ensure()
                high = bool(self.u8() & 1)
            self._ensure()
            room = len(self.parts[self.i]) - self.pos
            width = 2 if high else 1
            n = min(count, room // width) or 1
            raw = self.take(n * width)
            out.append(raw.decode("utf-16-le") if high else raw.decode("latin-1"))
            count -= n
        return "".join(out)

    def unicode_string_plain(self) -> str:
        """A string without rich-text runs or extended data (formula results)."""
        cch = self.u16()
        flags = self.u8()
        return self.chars(cch, bool(flags & 1))

    def unicode_string(self) -> str:
        cch = self.u16()
        flags = self.u8()
        runs = self.u16() if flags & 0x08 else 0
        ext = self.u32() if flags & 0x04 else 0
        text = self.chars(cch, bool(flags & 1))
        self.take(4 * runs + ext)
        return text


def _short_string(data: bytes, off: int, wide_len: bool = False) -> str:
    if wide_len:
        cch = struct.unpack_from("<H", data, off)[0]
        off += 2
    else:
        cch = data[off]
        off += 1
    high = data[off] & 1
    off += 1
    raw = data[off:off + cch * (2 if high else 1)]
    return raw.decode("utf-16-le") if high else raw.decode("latin-1")


def _rk(v: int) -> float:
    if v & 2:
        num = float(v >> 2 if not (v >> 31) else (v >> 2) - (1 << 30))
    else:
        num = struct.unpack("<d", struct.pack("<Q", (v & 0xFFFFFFFC) << 32))[0]
    return num / 100 if v & 1 else num


def _records(stream: bytes, start: int = 0):
    pos = start
    while pos + 4 <= len(stream):
        rtype, length = struct.unpack_from("<HH", stream, pos)
        yield rtype, stream[pos + 4:pos + 4 + length], pos
        pos += 4 + length


def decode_xls(data: bytes) -> list[tuple[str, bool, list[list[tuple]]]]:
    """Sheets of a binary workbook: ``(name, date1904, rows)``."""
    cf = CompoundFile(data)
    name = "Workbook" if "Workbook" in cf.entries else "Book"
    wb = cf.stream(name)
    date1904 = False
    sheets: list[tuple[str, int]] = []
    formats: dict[int, str] = {}
    xf_formats: list[int] = []
    sst: list[str] = []
    recs = list(_records(wb))
    i = 0
    while i < len(recs):
        rtype, body, _ = recs[i]
        if rtype == 0x0022:
            date1904 = struct.unpack_from("<H", body, 0)[0] == 1
        elif rtype == 0x0085:
            pos = struct.unpack_from("<I", body, 0)[0]
            if body[5] == 0:  # worksheet
                sheets.append((_short_string(body, 6), pos))
        elif rtype == 0x041E:
            formats[struct.unpack_from("<H", body, 0)[0]] = _short_string(body, 2, wide_len=True)
        elif rtype == 0x00E0:
            xf_formats.append(struct.unpack_from("<H", body, 2)[0])
        elif rtype == 0x00FC:
            parts = [body[8:]]
            j = i + 1
            while j < len(recs) and recs[j][0] == 0x003C:
                parts.append(recs[j][1])
                j += 1
            seg = _Segments(parts)
            for _ in range(struct.unpack_from("<I", body, 4)[0]):
                sst.append(seg.unicode_string())
            i = j
            continue
        elif rtype == 0x000A:
            break
        i += 1
    date_xf = {
        k for k, f in enumerate(xf_formats)
        if f in BUILTIN_DATE_FORMATS or (f in formats and is_date_format(formats[f]))
    }

    def number(xf: int, value: float) -> tuple:
        return ("date" if xf in date_xf else "number", render_number(value), value)

    out = []
    for sheet_name, start in sheets:
        grid: dict[int, dict[int, tuple]] = {}
        pending = None
        for rtype, body, _ in _records(wb, start):
            if rtype == 0x000A:
                break
            if rtype in (0x0203, 0x027E, 0x00FD, 0x0204, 0x0006, 0x0205):
                row, col, xf = struct.unpack_from("<HHH", body, 0)
                cells = grid.setdefault(row, {})
                if rtype == 0x0203:
                    cells[col] = number(xf, struct.unpack_from("<d", body, 6)[0])
                elif rtype == 0x027E:
                    cells[col] = number(xf, _rk(struct.unpack_from("<I", body, 6)[0]))
                elif rtype == 0x00FD:
                    cells[col] = ("text", sst[struct.unpack_from("<I", body, 6)[0]], None)
                elif rtype == 0x0204:
                    cells[col] = ("text", _short_string(body, 6, wide_len=True), None)
                elif rtype == 0x0205:
                    value, is_error = body[6], body[7]
                    cells[col] = ("error", str(value), None) if is_error else ("boolean", str(value), float(value))
                else:
                    res = body[6:14]
                    if res[6:8] == b"\xff\xff":
                        kind = res[0]
                        if kind == 0:
                            pending = (row, col)
                        elif kind == 1:
                            cells[col] = ("boolean", str(res[2]), float(res[2]))
                        elif kind == 2:
                            cells[col] = ("error", str(res[2]), None)
                    else:
                        cells[col] = number(xf, struct.unpack("<d", res)[0])
            elif rtype == 0x00BD:
                row, first = struct.unpack_from("<HH", body, 0)
                n = (len(body) - 6) // 6
                cells = grid.setdefault(row, {})
                for k in range(n):
                    xf, rk = struct.unpack_from("<HI", body, 4 + 6 * k)
                    cells[first + k] = number(xf, _rk(rk))
            elif rtype == 0x0201:
                row, col = struct.unpack_from("<HH", body, 0)
                grid.setdefault(row, {}).setdefault(col, EMPTY)
            elif rtype == 0x00BE:
                row, first = struct.unpack_from("<HH", body, 0)
                cells = grid.setdefault(row, {})
                for k in range((len(body) - 6) // 2):
                    cells.setdefault(first + k, EMPTY)
            elif rtype == 0x0207 and pending is not None:
                r, c = pending
                grid.setdefault(r, {})[c] = ("text", _Segments([body]).unicode_string_plain(), None)
                pending = None
        out.append((sheet_name, date1904, pad_grid(grid)))
    return out

