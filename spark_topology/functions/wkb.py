"""Decoding of WKB and EWKB geometry in Arrow batches.

Spark has no function that lists the vertices of a binary geometry, so this
module decodes them inside tasks, one Arrow batch at a time: plain lines
together from the batch's buffers, other kinds one by one with ``struct`` and
one ``numpy.frombuffer`` call per coordinate block.  Both byte orders, the EWKB SRID/Z/M flags and the
ISO Z/M type codes (1000s, 2000s, 3000s) are understood; Z and M values are
skipped.  Each coordinate sequence (a point, a line, a ring) is one *part*.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# Geometry type codes of the WKB standard and their names.
TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}

_EWKB_Z = 0x80000000
_EWKB_M = 0x40000000
_EWKB_SRID = 0x20000000


class InvalidGeometry(ValueError):
    """The bytes are not a decodable WKB or EWKB geometry."""


def _coords(buf, pos, end, n, dims, dtype):
    stop = pos + 8 * dims * n
    if n < 0 or stop > end:
        raise InvalidGeometry("coordinates run past the end")
    block = np.frombuffer(buf, dtype=dtype, count=dims * n, offset=pos).reshape(n, dims)
    return block[:, :2], stop


def _geometry(buf, pos, end, parts):
    """Read one geometry at ``pos``, however deep its collections are nested.

    Appends each coordinate sequence to ``parts``; returns the outer type code.
    """
    outer, to_read = None, 1
    while to_read:
        pos, kind, members = _member(buf, pos, end, parts)
        outer = outer or kind
        to_read += members - 1
    return outer


def _member(buf, pos, end, parts):
    """The position after one geometry, its type code and how many members follow if it is a collection."""
    if pos + 5 > end:
        raise InvalidGeometry("truncated header")
    order = buf[pos]
    if order == 1:
        e = "<"
    elif order == 0:
        e = ">"
    else:
        raise InvalidGeometry("bad byte order")
    (word,) = struct.unpack_from(e + "I", buf, pos + 1)
    pos += 5
    z = bool(word & _EWKB_Z)
    m = bool(word & _EWKB_M)
    iso, kind = divmod(word & 0x0FFFFFFF, 1000)
    if iso in (1, 3):
        z = True
    if iso in (2, 3):
        m = True
    if iso > 3 or kind not in TYPE_NAMES:
        raise InvalidGeometry("unknown type")
    if word & _EWKB_SRID:
        pos += 4
    dims = 2 + z + m
    dtype = np.dtype(e + "f8")
    uint = e + "I"
    if kind == 1:
        xy, pos = _coords(buf, pos, end, 1, dims, dtype)
        if not (np.isnan(xy[0, 0]) and np.isnan(xy[0, 1])):
            parts.append(xy)
        return pos, kind, 0
    if pos + 4 > end:
        raise InvalidGeometry("truncated count")
    (n,) = struct.unpack_from(uint, buf, pos)
    pos += 4
    if kind == 2:
        xy, pos = _coords(buf, pos, end, n, dims, dtype)
        parts.append(xy)
        return pos, kind, 0
    if kind == 3:
        for _ in range(n):
            if pos + 4 > end:
                raise InvalidGeometry("truncated ring")
            (k,) = struct.unpack_from(uint, buf, pos)
            xy, pos = _coords(buf, pos + 4, end, k, dims, dtype)
            parts.append(xy)
        return pos, kind, 0
    return pos, kind, n


def header(buf: bytes) -> tuple[str | None, bool, bool]:
    """Byte order name, SRID flag and Z flag of the outermost type word."""
    if not buf:
        return None, False, False
    order = {1: "little", 0: "big"}.get(buf[0])
    if order is None or len(buf) < 5:
        return order, False, False
    (word,) = struct.unpack_from("<I" if buf[0] == 1 else ">I", buf, 1)
    iso = (word & 0x0FFFFFFF) // 1000
    return order, bool(word & _EWKB_SRID), bool(word & _EWKB_Z) or iso in (1, 3)


def decode(buf: bytes):
    """Type code and list of (n, 2) coordinate arrays of one geometry."""
    parts: list[np.ndarray] = []
    kind = _geometry(buf, 0, len(buf), parts)
    return kind, parts


def _binary_rows(arr: pa.Array):
    """Yield (index, bytes or None) without copying the whole column into Python."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    for i, v in enumerate(arr.to_pylist()):
        yield i, v


def _lines_at_once(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """Which geometries are whole lines, and for those: how many vertices, where the first lies, values per vertex, byte order."""
    line = sizes >= 9
    at = np.where(line, starts, 0)
    big = data[at] == 0
    line &= data[at] <= 1

    def number(first: np.ndarray) -> np.ndarray:
        read = np.zeros(len(first), np.int64)
        for i in range(4):
            read |= data[first + np.where(big, 3 - i, i)].astype(np.int64) << (8 * i)
        return read

    word = number(np.where(line, at + 1, 0))
    iso, kind = np.divmod(word & 0x0FFFFFFF, 1000)
    header = 5 + np.where(word & _EWKB_SRID, 4, 0)
    line &= (kind == 2) & (iso <= 3) & (sizes >= header + 4)
    many = number(np.where(line, at + header, 0))
    values = 2 + ((word & _EWKB_Z != 0) | (iso == 1) | (iso == 3)) + ((word & _EWKB_M != 0) | (iso == 2) | (iso == 3))
    line &= header + 4 + 8 * values * many <= sizes
    return line, many, at + header + 4, values, big


def _doubles(data: np.ndarray, at: np.ndarray, big: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers at byte positions ``at`` and those right behind them."""
    first, second = np.empty(len(at)), np.empty(len(at))
    shift = (at % 8) * 2 + big
    for way in np.unique(shift):
        chosen = np.flatnonzero(shift == way)
        skip = int(way) // 2
        aligned = data[skip : skip + (len(data) - skip) // 8 * 8].view(">f8" if way % 2 else "<f8")
        index = at[chosen] // 8
        first[chosen], second[chosen] = aligned[index], aligned[index + 1]
    return first, second


def explode_batch(arr: pa.Array):
    """Vertices of every geometry of a binary Arrow array.

    Returns flat numpy arrays ``(row, part, position, lon, lat)`` ordered by
    row and position; null, empty and undecodable geometries give no vertices.
    Lines, by far the commonest kind, are read all at once from the array's
    buffers, other kinds one by one.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = arr.cast(pa.binary())
    _, offsets, data = arr.buffers()
    if data is None or not data.size:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.float64, np.float64))
    offsets = np.frombuffer(offsets, np.int32)[arr.offset : arr.offset + len(arr) + 1].astype(np.int64)
    data, sizes = np.frombuffer(data, np.uint8), np.diff(offsets)
    if arr.null_count:
        sizes = np.where(arr.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    line, many, first, values, big = _lines_at_once(data, offsets[:-1], sizes)
    line_rows = np.flatnonzero(line)
    many = many[line_rows]
    row = np.repeat(line_rows, many)
    position = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    lon, lat = _doubles(data, first[row] + 8 * values[row] * position, big[row])
    found = [[row], [np.ones(len(row), np.int32)], [(position + 1).astype(np.int32)], [lon], [lat]]
    for i in np.flatnonzero(~line & (sizes > 0)).tolist():
        try:
            _, parts = decode(arr[i].as_py())
        except (InvalidGeometry, struct.error):
            continue
        lengths = [len(xy) for xy in parts]
        xy = np.concatenate([np.zeros((0, 2)), *parts])
        part = np.repeat(np.arange(1, len(parts) + 1, dtype=np.int32), lengths)
        for column, new in zip(found, (np.full(len(xy), i), part, np.arange(1, len(xy) + 1, dtype=np.int32), xy[:, 0], xy[:, 1])):
            column.append(new)
    columns = [np.concatenate(c) for c in found]
    if len(found[0]) > 1:
        order = np.argsort(columns[0], kind="stable")
        columns = [c[order] for c in columns]
    return tuple(columns)


def slices(arr: pa.Array, size: int = SLICE_BYTES):
    """Ranges ``(start, length)`` of rows with about ``size`` bytes of geometry, or one longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(arr), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop - start
        start = stop


def describe_batch(arr: pa.Array) -> dict[str, list]:
    """Per-geometry summary: type name, counts and header flags.

    ``geom_type`` is None for null input and ``"invalid"`` for undecodable
    bytes; empty geometries keep their type with zero counts.
    """
    out: dict[str, list] = {k: [] for k in ("geom_type", "n_vertices", "n_parts", "byte_order", "has_srid", "has_z")}
    for _, buf in _binary_rows(arr):
        if buf is None:
            out["geom_type"].append(None)
            out["n_vertices"].append(0)
            out["n_parts"].append(0)
            out["byte_order"].append(None)
            out["has_srid"].append(False)
            out["has_z"].append(False)
            continue
        order, srid, z = header(buf)
        try:
            kind, parts = decode(buf)
            n_vertices = int(sum(p.shape[0] for p in parts))
            if kind == 1:
                n_parts = 1 if n_vertices else 0
            else:
                n_parts = len(parts) if n_vertices else 0
            name = TYPE_NAMES[kind]
        except (InvalidGeometry, struct.error):
            name, n_vertices, n_parts = "invalid", 0, 0
        out["geom_type"].append(name)
        out["n_vertices"].append(n_vertices)
        out["n_parts"].append(n_parts)
        out["byte_order"].append(order)
        out["has_srid"].append(srid)
        out["has_z"].append(z)
    return out


def encode_linestring(coords, big_endian: bool = False, srid: int | None = None) -> bytes:
    """WKB (or EWKB with an SRID) of a line; used to store lines built from vertex arrays."""
    e = ">" if big_endian else "<"
    word = 2 | (_EWKB_SRID if srid is not None else 0)
    head = struct.pack(e + "BI", 0 if big_endian else 1, word)
    if srid is not None:
        head += struct.pack(e + "I", srid)
    body = struct.pack(e + "I", len(coords)) + b"".join(struct.pack(e + "dd", x, y) for x, y in coords)
    return head + body
