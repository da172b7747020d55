"""Vector and archive operators against brute force on small invented rows."""

from __future__ import annotations

import io

import numpy as np
import pytest

from lakeshore.llm import similar_vectors as module
from lakeshore.llm.nearest_vectors import nearest_vectors
from lakeshore.llm.similar_vectors import similar_vectors
from lakeshore.llm.warc import Lines, open_store, payload_digest, read_archives, read_records, write_archives

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def _vectors(spark, n=300, width=16):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((n, width))
    base[n // 2 :] = base[rng.integers(0, 9, n - n // 2)] + 0.04 * rng.standard_normal((n - n // 2, width))
    rows = [(i, [float(x) for x in v], i % 2, "x") for i, v in enumerate(base)]
    rows += [(1000, rows[1][1], 1, "x"), (1001, rows[1][1], None, "x"), (1002, None, 1, "x"), (1003, [0.0] * width, 1, "x")]
    rows += [(1004, [float("nan")] * width, 1, "x"), (1005, [], 1, "x"), (1006, [1.0, 2.0], 1, "x"), (None, rows[1][1], 1, "x")]
    rows += [(1007, [None] * width, 1, "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_links_equal_brute_force(spark):
    rows, table = _vectors(spark)
    usable = {i for i, r in enumerate(rows) if r[2] is not None and r[1] and len(r[1]) == 16 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])}
    units = {i: np.array(np.float32(rows[i][1]), float) / np.linalg.norm(np.float32(rows[i][1]).astype(float)) for i in usable}
    near = {i: {j for j in usable if j != i and rows[i][2] == rows[j][2] and units[i] @ units[j] >= 0.98} for i in usable}
    wanted = []
    for i, r in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            more = near.get(open_.pop(), set()) - reached
            reached |= more
            open_ += more
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        wanted.append((r[0] if r[0] is not None else -1, len(near.get(i, ())), min(ids)))
    found = similar_vectors(table).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id) for r in found) == sorted(wanted)
    assert similar_vectors(table.limit(0)).count() == 0


def test_dense_groups_stay_joined(spark):
    # Two invented groups: cosine 0.999 inside each, 0.985 between them.
    rng = np.random.default_rng(7)
    axes = np.linalg.qr(rng.standard_normal((160, 160)))[0]
    middle = [axes[0], 0.986 * axes[0] + np.sqrt(1 - 0.986**2) * axes[1]]
    base = [np.sqrt(0.999) * middle[i % 2] + np.sqrt(0.001) * axes[2 + i] for i in range(120)]
    rows = [(i, [float(x) for x in v], 1, "x") for i, v in enumerate(base)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(119, 0)}


def test_links_that_only_the_audit_finds_count(spark, monkeypatch):
    # An invented group of 60 supplies nearly all links; the search misses the one pair beside it.
    rng = np.random.default_rng(8)
    axes = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    base = [np.sqrt(0.999) * axes[0] + np.sqrt(0.001) * axes[2 + i] for i in range(60)] + [axes[1], axes[1] + 0.1 * axes[63]]
    rows = [(i, [float(x) for x in v], 1, "x") for i, v in enumerate(base)]
    search = module._sorted_runs
    monkeypatch.setattr(module, "_sorted_runs", lambda nodes, *rest: search(nodes.where("id < 60"), *rest))
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (59, 0) if i < 60 else (1, 60) for i in range(62)}


def test_rare_links_are_audited(spark, monkeypatch):
    """Of 400 invented vectors five pairs are linked, and the search misses them."""
    rng = np.random.default_rng(9)
    base = rng.standard_normal((400, 32))
    base[1:10:2] = base[:10:2] * 1.01 + 0.001
    rows = [(i, [float(x) for x in v], 1, "x") for i, v in enumerate(base)]
    search = module._sorted_runs
    monkeypatch.setattr(module, "_sorted_runs", lambda nodes, *rest: search(nodes.where("id >= 10"), *rest))
    monkeypatch.setattr(module, "AUDITED", 25)
    found = {r.vec_id: r.component_id for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 if i < 10 else i for i in range(400)}


def test_nearest_have_recall(spark):
    rows, table = _vectors(spark)
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"), k=5).collect()
    usable = [(r[0], np.array(np.float32(r[1]), float)) for r in rows if r[0] is not None and r[1] and len(r[1]) == 16 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    hits = total = 0
    for key, vector in usable:
        if key % 10:
            continue
        best = sorted((float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in usable if i != key)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == key)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        total += 5
    assert hits >= 0.95 * total
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_archives_are_an_exact_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, repeated rows, line breaks that look like records.
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(7, "http://a/x y", html), (3, "http://b", html), (3, "http://b", html), (4, None, None), (5, "http://c", ""), (None, "u", html), (9, "v", "big" * 99999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    write_archives(pages, path)
    records = read_archives(spark, path)
    found = records.collect()
    assert len(found) == len(rows) and all(r.intact for r in found if r.record_type == "response")
    assert sorted(r.payload.decode() for r in found if r.payload is not None) == sorted({html, "", "big" * 99999})
    same = [r for r in found if r.payload_digest == payload_digest(html.encode())]
    original = [r.record_id for r in same if r.record_type == "response"]
    assert len(original) == 1 and original[0].startswith("urn:page:3:")
    assert {r.refers_to for r in same if r.record_type == "revisit"} == set(original)
    assert {r.payload_bytes for r in same} == {len(html.encode())}
    assert records.where("record_type = 'revisit'").count() == 4
    assert records.where("target_uri is not null and record_type in ('response')").count() == 2
    assert read_archives(spark, path, payloads=False).where("payload is null").count() == len(rows)


def test_unwanted_records_are_passed_over():
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    data = Lines(io.BytesIO(record % b"metadata" + record % b"resource"))
    rows = list(read_records(data, lambda fields: fields["record_type"] == "resource"))
    assert [(r[1], r[6]) for r in rows] == [("resource", b"abcd")]
    with pytest.raises(ValueError):
        list(read_records(Lines(io.BytesIO(b"HTTP/1.1 200\r\n"))))


@pytest.mark.parametrize("length", ["", "Content-Length: x\r\n"])
def test_records_without_a_length_are_passed_over(length):
    # Made-up archive; the broken record stands between two whole ones.
    whole = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{}>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    broken = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\n{length}\r\nlost\r\ntext\r\n\r\n"
    found = list(read_records(io.BytesIO((whole.format("a") + broken + whole.format("c")).encode())))
    assert [row[-2] for row in found] == [b"abc", None, b"abc"] and found[1][-1] is False


def test_addresses_of_object_stores():
    store, path = open_store("s3a://bucket/archives/part", "http://store.example:9000")
    assert store.type_name == "s3" and path == "bucket/archives/part"
    assert open_store("file:///archives")[1] == "/archives"
