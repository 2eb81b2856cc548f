"""Archives are read back exactly as written."""

import base64
import hashlib
import io
import zipfile

import pytest

from marketlens.llm.web_archive import archive_index, archived_pages, read_records, stored_members, write_archives
from marketlens.sources.tables import table_file


def _want(rows, least=0):
    first = {}
    for i, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, html in rows:
        body = (html or "").encode()
        refers = first[html or ""] if first[html or ""] != i and len(body) >= least else None
        out.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if refers is not None else "response", refers))
    return sorted(out, key=str)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_every_page(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(table_file(folder, "pages")).collect()]
    assert sorted(map(tuple, archived_pages(spark, folder).collect()), key=str) == _want(rows)


def test_round_trip(spark, scratch):
    rows = [(1, "http://a/é x\r\n", "ß" * 9), (2, None, None), (3, "", ""), (4, "u", "same page"), (5, "v", "same page"), (6, "w", "x")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    written = write_archives(pages, f"file://{scratch}/a", least_bytes=5).toPandas()
    assert written["records"].sum() == 6
    back = read_records(archive_index(spark.createDataFrame(written))).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back], key=str) == _want(
        [(r[0], r[2]) for r in rows], least=5)
    assert {r.page_id: r.html for r in back if r.record_type == "response"} == {r[0]: r[2] or "" for r in rows if r[0] != 5}
    assert archive_index(spark.createDataFrame(written).limit(0)).collect() == []


def test_large_ids_stay_exact(spark, scratch):
    rows = [(2 ** 60 + i, html) for i, html in ((1, "same"), (3, "same"), (5, "other"), (7, "same"))]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string").coalesce(1)
    written = write_archives(pages, f"file://{scratch}/large").toPandas()
    back = read_records(archive_index(spark.createDataFrame(written))).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back], key=str) == _want(rows)


@pytest.mark.parametrize("wide", [False, True])
def test_directory(monkeypatch, wide):
    if wide:  # forces ZIP64 fields and end records
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a", b"first member")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.writestr("é/b", b"second member, longer")
        z.comment = b"a comment"
    members = stored_members(data, len(data.getvalue()))
    assert {k: data.getvalue()[s:s + n] for k, (s, n) in members.items()} == {"a": b"first member", "é/b": b"second member, longer"}
