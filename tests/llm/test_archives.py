from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from tabclass.llm.archives import ARC_FIELDS, convert_archives, read_archives


def arc_file(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up ARC file of ``(url, time, content)`` records."""
    extra = b" 200 - - 0 x.arc" if version == 2 else b""
    block = f"{version} 0 test\n{' '.join(ARC_FIELDS[version])}\n\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain" + extra + b" %d\n" % len(block) + block
    for url, time, content in records:
        out += f"{url} 192.0.2.1 {time} text/html".encode() + extra + b" %d\n" % len(content) + content + b"\n"
    return out


def test_round_trip_with_revisits(spark, scratch):
    http = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n%s"
    pages = {
        "19990101000001": b"same \xff\x00 bytes", "19990101000002": b"", "19990101000003": b"same \xff\x00 bytes",
        "19990101000004": "\r\n\r\nWARC/1.1 ü\n\n".encode(), "19990101000005": b"",
    }
    records = [("http://example.org/a b" if i == 1 else f"http://example.org/{i}", t, http % (len(p), p)) for i, (t, p) in enumerate(pages.items())]
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/1.arc", "wb") as file:
        file.write(arc_file(1, records[:2]))
    with open(f"{scratch}/arc/2.arc.gz", "wb") as file:
        file.write(gzip.compress(arc_file(2, [*records[2:], ("dns:example.org", "19990101000006", b"no http")])))
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = {r["captured"].strftime("%Y%m%d%H%M%S"): r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert rows.pop("19990101000006")["record_type"] == "resource"
    assert len(rows) == len(pages)
    for time, payload in pages.items():
        latest = max(t for t, p in pages.items() if p == payload)
        row = rows[time]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["record_type"] == ("response" if time == latest else "revisit")
        assert row["refers_to"] == (None if time == latest else rows[latest]["record_id"])


def test_wrong_lengths_stop_the_job(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/1.arc", "wb") as file:
        file.write(arc_file(1, [("http://example.org/", "19990101000001", b"cut off here")])[:-5])
    with pytest.raises(Exception, match="declares 12 bytes"):
        convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
