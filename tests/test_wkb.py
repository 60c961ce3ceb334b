"""The WKB/EWKB decoder on hand-made geometries of every kind and encoding."""

import struct

import numpy as np
import pyarrow as pa

from spark_topology.functions import wkb


def _wkb(kind, body, big=False, srid=None, z=False, iso_z=False):
    e = ">" if big else "<"
    word = kind + (1000 if iso_z else 0)
    if z and not iso_z:
        word |= 0x80000000
    if srid is not None:
        word |= 0x20000000
    head = struct.pack(e + "BI", 0 if big else 1, word)
    if srid is not None:
        head += struct.pack(e + "I", srid)
    return head + body(e)


def _line(coords, dims=2):
    def body(e):
        out = struct.pack(e + "I", len(coords))
        for c in coords:
            out += struct.pack(e + "d" * dims, *c)
        return out

    return body


def test_linestring_both_byte_orders_and_ewkb():
    coords = [(2.35, 48.85), (2.351, 48.85), (-7.998877, 45.500321)]
    for big in (False, True):
        for srid in (None, 4326):
            kind, parts = wkb.decode(_wkb(2, _line(coords), big=big, srid=srid))
            assert kind == 2
            assert [tuple(p) for p in parts[0]] == coords


def test_z_values_are_skipped():
    coords3 = [(1.0, 2.0, 99.0), (3.0, 4.0, 98.0)]
    for iso in (False, True):
        _, parts = wkb.decode(_wkb(2, _line(coords3, 3), z=not iso, iso_z=iso, srid=None if iso else 4326))
        assert [tuple(p) for p in parts[0]] == [(1.0, 2.0), (3.0, 4.0)]


def test_polygon_rings_and_multilines_are_parts():
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    hole = [(0.2, 0.2), (0.3, 0.2), (0.2, 0.3), (0.2, 0.2)]

    def poly(e):
        return struct.pack(e + "I", 2) + _line(ring)(e)[0:] + _line(hole)(e)

    kind, parts = wkb.decode(_wkb(3, poly, big=True))
    assert kind == 3 and len(parts) == 2 and parts[0].shape == (4, 2)

    def multi(e):
        sub = lambda c: struct.pack(e + "BI", 0 if e == ">" else 1, 2) + _line(c)(e)
        return struct.pack(e + "I", 2) + sub([(0.0, 0.0), (1.0, 1.0)]) + sub([(5.0, 5.0), (6.0, 6.0), (7.0, 7.0)])

    kind, parts = wkb.decode(_wkb(5, multi))
    assert kind == 5 and [p.shape[0] for p in parts] == [2, 3]


def test_explode_batch_positions_run_across_parts_and_skip_bad_rows():
    def multi(e):
        sub = lambda c: struct.pack(e + "BI", 1, 2) + _line(c)(e)
        return struct.pack(e + "I", 2) + sub([(0.0, 0.0), (1.0, 1.0)]) + sub([(5.0, 5.0)])

    empty_point = _wkb(1, lambda e: struct.pack(e + "dd", float("nan"), float("nan")))
    rows = [_wkb(5, multi), None, b"\x07garbage", _wkb(2, _line([])), empty_point, _wkb(1, lambda e: struct.pack(e + "dd", 3.0, 4.0))]
    row, part, pos, lon, lat = wkb.explode_batch(pa.array(rows, type=pa.binary()))
    assert row.tolist() == [0, 0, 0, 5]
    assert part.tolist() == [1, 1, 2, 1]
    assert pos.tolist() == [1, 2, 3, 1]
    assert lon.tolist() == [0.0, 1.0, 5.0, 3.0]


def test_describe_batch_reports_types_counts_and_flags():
    line = _wkb(2, _line([(1.0, 2.0), (3.0, 4.0)]), big=True, srid=4326)
    trunc = line[:-3]
    info = wkb.describe_batch(pa.array([line, trunc, None, _wkb(2, _line([]))], type=pa.binary()))
    assert info["geom_type"] == ["LineString", "invalid", None, "LineString"]
    assert info["n_vertices"] == [2, 0, 0, 0]
    assert info["n_parts"] == [1, 0, 0, 0]
    assert info["byte_order"] == ["big", "big", None, "little"]
    assert info["has_srid"] == [True, True, False, False]


def test_round_trip_of_encoder():
    coords = [(float(x), float(y)) for x, y in np.random.default_rng(3).uniform(-9, 50, size=(50, 2))]
    for big in (False, True):
        _, parts = wkb.decode(wkb.encode_linestring(coords, big_endian=big, srid=4326))
        assert [tuple(p) for p in parts[0]] == coords


def test_lines_read_at_once_equal_lines_read_one_by_one():
    rng = np.random.default_rng(6)
    rows = [None, b"", b"\x01", b"\x01\x02\x00\x00\x00", b"\x02" * 40, struct.pack("<BII", 1, 2, 9), struct.pack("<BII", 1, 2, 0)]
    for i in range(400):
        coords = rng.normal(size=(int(rng.integers(0, 9)), 3))
        form = i % 6
        line = _wkb(2, _line(coords[:, : 3 if form in (2, 3) else 2].tolist(), 3 if form in (2, 3) else 2), big=i % 4 == 1, srid=4326 if i % 5 == 0 else None, z=form == 2, iso_z=form == 3)
        rows.append(line[:-3] if form == 4 and i % 7 == 0 else line + b"x" if form == 5 and i % 3 == 0 else line)
        if i % 11 == 0:
            rows.append(_wkb(1, lambda e: struct.pack(e + "dd", i, -i), big=i % 2 == 1))
    want = []
    for i, buf in enumerate(rows):
        try:
            parts = wkb.decode(buf)[1] if buf else []
        except (wkb.InvalidGeometry, struct.error):
            continue
        places = [(p, *xy) for p, part in enumerate(parts, 1) for xy in part.tolist()]
        want += [(i, p, k, x, y) for k, (p, x, y) in enumerate(places, 1)]
    whole = pa.array([b"skipped", *rows], pa.binary())[1:]
    assert list(zip(*(c.tolist() for c in wkb.explode_batch(whole)))) == want
    assert sum(n for _, n in wkb.slices(whole, 100)) == len(rows)
    assert [len(c) for c in wkb.explode_batch(whole[:2])] == [0] * 5
