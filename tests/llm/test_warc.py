import base64
import glob
import gzip
import hashlib

from orderlens.llm.warc import _member, _read_members, read_archive, with_originals, write_archive

SCHEMA = "page_id long, url string, payload binary, extra string"


def pages_of(spark, rows):
    return spark.createDataFrame([(i, url, None if p is None else bytearray(p), "x") for i, url, p in rows], SCHEMA)


def test_pages_come_back_from_their_archive(spark, scratch):
    long = b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(600_000))  # over 16 MiB
    rows = [(i, f"http://example.com/{i}", b"<p>%d</p>\r\n\r\n\0" % (i % 7)) for i in range(40)]
    rows += [(50, None, b""), (51, "http://a b\n", b""), (52, "é", long), (None, "x", b"<p>3</p>\r\n\r\n\0"), (60, "x", "ü".encode())]
    write_archive(with_originals(pages_of(spark, rows)), f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive").collect()
    first = {}
    for i, _, payload in rows:
        first[payload] = min(i if i is not None else 1000, first.get(payload, 1000))
    want = {}
    for i, url, payload in rows:
        original = i == first[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[i] = ("response" if original else "revisit", None if original else str(first[payload]), digest, len(payload), payload if original else None)
    got = {r["page_id"] and int(r["page_id"]): (r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"], r["payload"] and bytes(r["payload"])) for r in records}
    assert len(records) == len(rows) and {k: (*v[:4], v[4] or None) for k, v in got.items()} == {k: (*v[:4], v[4] or None) for k, v in want.items()}
    assert {r["problem"] for r in records} == {None}
    assert {r["target_uri"] for r in records} >= {None, "http://a%20b%0A", "é"}
    # Any gzip reader takes the files.
    files = [gzip.open(f).read() for f in glob.glob(f"{scratch}/archive/part-*")]
    assert sum(f.count(b"WARC/1.1\r\n") for f in files) == len(rows)


def test_small_payloads_are_stored_again(spark):
    pages = pages_of(spark, [(1, None, b"ab"), (2, None, b"ab"), (3, None, b"abc"), (4, None, b"abc"), (4, None, b"abc"), (5, None, None), (3, None, b"abc"), (6, None, b"")])
    found = with_originals(pages, min_bytes=3).select("page_id", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == [(1, None), (2, None), (3, None), (3, None), (4, 3), (4, 3), (5, None), (6, None)]


def test_a_missing_payload_is_an_empty_one(spark):
    found = with_originals(pages_of(spark, [(1, None, None), (2, None, b"")])).select("page_id", "refers_to").collect()
    assert sorted(map(tuple, found)) == [(1, None), (2, 1)]


def test_no_pages(spark, scratch):
    write_archive(with_originals(pages_of(spark, [])), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").collect() == []


def test_damaged_records_are_reported_and_skipped():
    members = [_member(str(i), "u", b"payload %d" % i, None, "2024-01-01T00:00:00Z") for i in range(5)]
    record = gzip.decompress(members[1])
    members[1] = gzip.compress(record.replace(b"payload 1", b"payload X"))
    members[2] = gzip.compress(gzip.decompress(members[2]).replace(b"payload 2", b"pay"))
    members[3] = members[3][:40] + bytes(8) + members[3][48:]
    found = list(_read_members(memoryview(b"".join(members) + b"\0\0" + members[4][:60]), payloads=False))
    assert [row[0] for row in found if row[-1] is None] == ["0", "4"]
    assert found[1][-1] == "block digest differs" and found[2][-1] == "record is shorter than its length"
    assert found[-1][-1] == "archive ends within a record"
