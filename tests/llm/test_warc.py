"""WARC files and fixity audits on small made archives."""

import gzip

from spark_topology.llm import warc

SCHEMA = "page_id long, url string, html string, file string, digest int"
# Page texts are made up; one holds what looks like a record of its own.
PAGES = [(i, f"http://a.example/{i}", f"<p>{i} é</p>\r\n\r\n" * (i % 9), None, 1) for i in range(300)]
PAGES += [(300, None, None, None, 1), (None, "x y", "no id", None, 1), PAGES[7], (301, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "f", 1)]


def test_records_can_be_read_back(spark, tmp_path):
    warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "a"))
    texts = []
    for file in (tmp_path / "a").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        for at, size, _ in warc.records_of(data):
            assert data[at : at + 8] == b"WARC/1.1"
            texts.append(data[at : at + size].split(b"\r\n\r\n", 1)[1][:-4].decode())
    assert sorted(texts) == sorted(p[2] or "" for p in PAGES)


def audited(spark, tmp_path, first, second):
    for name, pages in (("a", first), ("b", second)):
        warc.write_warc(spark.createDataFrame(pages, SCHEMA), str(tmp_path / name))
    rows = warc.audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()
    return {(r.record_id.removeprefix("urn:page:"), r.damage) for r in rows}


def test_equal_replicas_and_empty_ones(spark, tmp_path):
    assert audited(spark, tmp_path, PAGES, PAGES[::-1]) == set()
    assert audited(spark, tmp_path / "none", [], []) == set()


def test_damage_is_located(spark, tmp_path, monkeypatch):
    changed = [(*p[:2], "<q" + p[2][2:], *p[3:]) if p[0] in (5, 211) else p for p in PAGES]
    assert audited(spark, tmp_path, PAGES, changed) == {("5", "changed"), ("211", "changed")}
    fewer = [p for p in PAGES if p[0] != 299]
    found = audited(spark, tmp_path / "2", PAGES, fewer)
    assert ("299", "missing") in found
    assert found - {("299", "missing")} <= {("300", "moved"), ("301", "moved")}


def test_files_with_one_member_per_record(spark, tmp_path):
    # Made-up records and damage.
    record = lambda i, text: f"WARC/1.1\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()
    members = [gzip.compress(record(i, f"text {i} " * 20)) for i in range(200)]
    changed = [*members[:150], gzip.compress(record(150, "TEXT 150 " * 20)), *members[151:]]
    broken = [*members[:150], members[150][:40] + b"\xff" * (len(members[150]) - 40), *members[151:]]
    damage = {}
    for name, content in (("same", members), ("changed", changed), ("longer", [*members, b"more"]), ("cut", [*members[:-1], members[-1][:-8]]), ("broken", broken)):
        for folder, parts in (("a", members), ("b", content)):
            (tmp_path / name / folder).mkdir(parents=True)
            (tmp_path / name / folder / "part-0.gz").write_bytes(b"".join(parts))
        rows = warc.audit_replicas(spark, str(tmp_path / name / "a"), str(tmp_path / name / "b")).collect()
        damage[name] = {(r.record_id, r.damage) for r in rows if r.damage != "moved"}
    assert damage["same"] == set()
    assert damage["changed"] == {("150", "changed")}
    assert damage["longer"] == damage["cut"] == {("", "extra")}
    assert damage["broken"] in ({("150", "missing"), ("", "extra")}, {("150", "changed"), ("", "extra")})


def test_damaged_stream_and_header():
    whole = b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    broken = whole.replace(b"Length", b"Lenxth")
    assert [(at, size) for at, size, _ in warc.records_of(whole + broken + whole)] == [(i * len(whole), len(whole)) for i in range(3)]
    packed = gzip.compress(whole * 50)
    assert whole.startswith(warc._unpacked(packed[:20])[:10])
    assert warc._unpacked(b"no stream") == b""
