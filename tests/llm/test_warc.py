import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tideline.llm import warc


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_round_trip(payload, size):
    assert warc.dechunked(warc.chunked(payload, size)) == payload


def test_damaged_framing_is_found():
    assert warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n") is None
    assert warc.dechunked(b"zz\r\nabc") is None
    assert warc.dechunked(b"3\r\nabc\r\n") is None


def test_round_trip(spark, tmp_path):
    same, long = "s" * 100, "é\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [
        (5, "http://a/x y\n?q=1", same), (3, "http://b", same), (9, None, same), (4, "u", "s" * 99), (6, "u", "s" * 99),
        (1, "", None), (2, "u", ""), (7, "long", long), (8, "long", long + "x"), (10, "again", long), (None, "no key", "k"), (None, None, same),
    ]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_warc(docs, str(tmp_path / "w"))
    got = warc.read_warc(spark, str(tmp_path / "w")).collect()
    assert len(got) == len(pages) and all(r.intact for r in got)
    want = {}
    for key, url, html in pages:
        data = (html or "").encode()
        first = min(k for k, _, h in pages if k is not None and h == html) if len(data) >= 100 else key
        refers = first if first != key else None
        want[key, url] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers, None if refers else data)
    assert {(r.page_id, r.url): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in got} == want
    warc.write_warc(docs.limit(0), str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_missing_segment_is_reported():
    page = {"key": 1, "url": None, "payload": "x" * 100_000, "digest": "", "refers_to": None}
    data = b"".join(r + b"\r\n\r\n" for r in warc._page_records(page, "0"))
    records = list(warc.parse_records(data))
    assert [p["payload"] for p in warc._reassembled(records)] == [b"x" * 100_000]
    assert [p["intact"] for p in warc._reassembled(records[:1] + records[2:])] == [False]
    assert [p["intact"] for p in warc._reassembled(records[:-1])] == [False]


def test_archives_of_others(spark, tmp_path):
    def record(kind, block, name="x", length=None):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: {name}\r\nContent-Length: {length or len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n"
    records = [
        record("warcinfo", b"software: made up"), record("request", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", http + b"\r\nplain", "a"), b"\r\n",  # a line end too many
        record("response", http + b"Transfer-Encoding: Chunked\r\n\r\n2\r\nok\r\n0\r\n\r\n", "b"),
        b"WARC/1.0\r\nno: length\r\n\r\n", record("response", http + b"\r\ncut short", "c", 500),
    ]
    (tmp_path / "part-0.warc").write_bytes(b"".join(records))
    (tmp_path / "part-1.warc").write_bytes(record("response", http + b"\r\nwhole", "d") + b"WARC/1.0\r\nWARC-Ty")
    found = {r.url: (r.payload and bytes(r.payload), r.intact) for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert found == {"a": (b"plain", True), "b": (b"ok", True), "c": (None, False), "d": (b"whole", True)}
