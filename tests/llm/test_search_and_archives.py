"""Vector search against brute force, and web archives by a round trip."""

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import jobs, vector_search, warc

VECTORS = "vec_id long, embedding array<float>"


def brute_force(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v
              and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: [i for _, i in sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]]
            for q in usable if q % 20 == 0}


def nearest(spark, rows, k=5, **options):
    found = vector_search.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, k,
                                  "vec_id", "embedding", **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(120)]
    rows[20] = (20, None)
    rows[40] = (40, [0.0] * 4)
    rows[60] = (60, [1.0, float("nan"), 0.0, 0.0])
    rows[61] = (61, [1.0, None, 0.0, 0.0])
    rows[62] = (62, [float("inf"), 0.0, 0.0, 0.0])
    rows += [(200 + i, rows[1][1]) for i in range(30)]
    assert nearest(spark, [*rows, (None, [9.0] * 4)]) == brute_force(rows, 5)
    assert nearest(spark, rows[:3]) == brute_force(rows[:3], 5)
    assert nearest(spark, []) == {}


def test_recall_when_few_cells_are_visited(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.2 * rng.normal(size=16)).tolist()) for i in range(2000)]
    found, true = nearest(spark, rows, 10, visit_share=0.2, centroids=16), brute_force(rows, 10)
    hits = sum(len(set(found[q]) & set(true[q])) for q in true)
    assert hits >= 0.9 * sum(map(len, true.values()))


@pytest.mark.parametrize("size", [1500, 10_000])
def test_recall_without_clusters(spark, size):
    """Settings follow the size of the index: finer cells and a smaller share in the larger one."""
    rows = list(enumerate(np.random.default_rng(4).normal(size=(size, 32)).tolist()))
    found, true = nearest(spark, rows, 10), brute_force(rows, 10)
    hits = sum(len(set(found[q]) & set(true[q])) for q in true)
    assert hits >= 0.9 * sum(map(len, true.values()))
    assert vector_search.share_for(vector_search.centroids_for(size, 20_000)) < 0.95


PAGES = [(1, "http://a/1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b/\r\nx", None), (4, "http://b/4", ""),
         (5, "http://a/5", "é" * 50_000), (6, "http://a/6", "WARC/1.1\r\n\r\n\r\n"), (7, "http://a/7", "<p>one</p>")]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "set")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(warc.mark_revisits(pages, "page_id", "url", "html"), path)
    return path


def test_archives_round_trip(spark, archives):
    rows = {int(r["record_id"].rpartition(":")[2]): r
            for r in warc.read_archives(spark, archives, verify=True).collect()}
    assert len(rows) == len(PAGES)
    first = {}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        original = first.setdefault(payload, page_id)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original == page_id:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"]) == ("revisit", f"urn:page:{original}")


def test_predicates_reach_the_reader(spark, archives):
    records = warc.read_archives(spark, archives, "record_id string, record_type string, target_uri string")
    assert {r["record_id"] for r in records.filter("record_type = 'revisit'").collect()} == {
        "urn:page:2", "urn:page:4", "urn:page:7"}
    assert records.filter(F.col("target_uri").startswith("http://a/")).count() == 4
    assert records.filter("record_id IN ('urn:page:5', 'urn:page:6') AND target_uri > 'http://a/5'").count() == 1
    reader = warc.WarcReader(records.schema, {"path": archives})
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "response")])) == []


def test_foreign_archives(spark, tmp_path):
    """Members without lengths, and uncompressed records, with other record types between."""
    def record(kind: str, number: int, block: bytes) -> bytes:
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\nContent-Length: 9000\r\n\r\n" + b"y" * 9000
    records = [record("warcinfo", 1, b"software: none"), record("response", 2, page), record("request", 3, b"GET /")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(r["record_type"] for r in rows) == sorted(2 * ["warcinfo", "response", "request"])
    assert [bytes(r["payload"]) for r in rows if r["record_type"] == "response"] == 2 * [b"y" * 9000]
    only = warc.read_archives(spark, str(tmp_path), "record_id string, record_type string")
    assert only.filter("record_type = 'request'").count() == 2


def test_pages_without_an_id_are_archived(spark, tmp_path):
    """A page without an id is a record without one, and comes back as a null id."""
    rows = [(None, "http://a", "<p>x</p>"), (3, "http://b", "<p>y</p>"), (4, None, "<p>y</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {(r["page_id"], r["record_type"], r["refers_to"]) for r in jobs.archive_pages(spark, str(tmp_path)).collect()}
    assert found == {(None, "response", None), (3, "response", None), (4, "revisit", 3)}
