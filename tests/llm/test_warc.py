import base64
import hashlib

from ledgerline.llm.warc import read_captures, read_records, write_archive
from ledgerline.storage import work_folder

#: Made up for the tests: texts that look like parts of an archive, among others.
PAGES = [None, "", "<p>é 漢字</p>", "same", "same", "a\r\n\r\nWARC/1.1\r\nWARC-Type: request\r\n\r\nWARC/1.1\r\n", "WARC/1.1\r\nü WARC/1.1\r\n", "0\r\n\r\n", "x" * 90_000, "same ", "\n\r\n\r\n"]


def test_round_trip(spark):
    path = work_folder(spark, "pages")
    rows = [(i * 7, f"http://a.example/{i} \n" if i else None, html, "clash") for i, html in enumerate(PAGES)] + [(21, "http://a.example/3", "same", "repeated row")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), path)
    assert {r.type for r in read_records(spark, path).collect()} == {"request", "response", "revisit", "metadata"}
    got = read_captures(spark, path).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        data = (PAGES[r.page_id // 7] or "").encode()
        first = 7 * [(p or "").encode() for p in PAGES].index(data)
        a = r.response
        assert (a.payload_bytes, a.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (a.type, a.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert a.payload is None if a.refers_to is not None else bytes(a.payload) == data
        assert r.request.http.startswith("GET ") and str(r.page_id) in r.metadata.fields


def test_small_payloads_are_kept(spark):
    path = work_folder(spark, "pages")
    write_archive(spark.createDataFrame([(i, "u", "same") for i in range(3)], "page_id long, url string, html string"), path, least=5)
    assert [r.response.type for r in read_captures(spark, path).collect()] == ["response"] * 3


def test_empty_table(spark):
    path = work_folder(spark, "pages")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_captures(spark, path).count() == 0


def test_pages_with_one_id_keep_their_payloads(spark):
    path = work_folder(spark, "pages")
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = [(r.page_id, r.response.type, r.response.payload and bytes(r.response.payload), r.response.refers_to) for r in read_captures(spark, path).collect()]
    assert sorted(got, key=str) == [(1, "response", b"same", None), (2, "response", b"other", None), (2, "revisit", None, 1)]
