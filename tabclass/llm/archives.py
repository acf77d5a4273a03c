"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of its record
lines; every record is one such line and as many bytes as it declares. The
converter synthesises what WARC asks for and ARC lacks: record identifiers, ISO
timestamps, record types and payload digests. Of records with equal payloads
the latest capture stays a response and the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Field names of record lines by version, as version blocks list them.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

KEYS = "uri string, captured string, digest string, bytes long"
CAPTURES = KEYS + ", ip string, head binary, payload binary"
RECORDS = (
    "record_id string, record_type string, uri string, captured timestamp, payload_digest string, "
    "payload_bytes long, refers_to string, refers_to_captured timestamp"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """Archives may be compressed, as a whole or record by record."""
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, its empty line included, and payload; no head where there is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return head + end, payload


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Field values and content of each record, version blocks left out."""
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        if not line:  # between records
            at += 1
            continue
        # Only URLs may contain blanks.
        values = line.rsplit(" ", len(fields) - 1)
        if line.startswith("filedesc://"):
            values = [line.split(" ")[0], *line.split(" ")[1:]]
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        if len(block) < length:
            raise ValueError(f"ARC record {values[0]} declares {length} bytes and has {len(block)}")
        at = end + 1 + length
        if line.startswith("filedesc://"):
            version, names = block.decode("utf-8", "replace").split("\n")[:2]
            fields = names.split() or ARC_FIELDS[int(version.split()[0])]
        else:
            yield dict(zip(fields, values, strict=True)), block


def _captures(whole: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Parser of ARC files; without ``whole`` it gives the columns of ``KEYS`` alone."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = []
                for fields, block in arc_records(unpacked(content)):
                    head, payload = http_parts(block)
                    key = (fields["URL"], fields["Archive-date"], payload_digest(payload), len(payload))
                    rows.append((*key, fields["IP-address"], head, payload) if whole else key)
                yield pd.DataFrame(rows, columns=["uri", "captured", "digest", "bytes", "ip", "head", "payload"][: len(rows[0]) if rows else 4 + 3 * whole])

    return parse


def _record_id() -> Column:
    """The same identifier for the same capture in every run."""
    digest = F.md5(F.concat_ws("\n", "uri", "captured", "digest"))
    dashed = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">"))


def _iso(captured: str) -> Column:
    """Both formats count in UTC, so only the punctuation differs."""
    return F.regexp_replace(captured, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write the records of all ARC files below ``arc_folder`` to new WARC files.

    One task reads an ARC file whole; archives are small for that purpose (about
    100 MB by custom). A record whose declared length is wrong stops the job.
    Captures equal in address, time and payload are one record, logged twice.
    """
    files = _files(spark, arc_folder)
    latest = (
        files.mapInPandas(_captures(False), KEYS)
        .withColumn("id", _record_id())
        .groupBy("digest")
        .agg(F.max(F.struct("captured", "id", "uri")).alias("latest"))
        .withColumnRenamed("digest", "latest_digest")
    )
    captures = files.mapInPandas(_captures(True), CAPTURES).withColumn("id", _record_id())
    records = captures.join(latest, captures["digest"] == latest["latest_digest"]).withColumn(
        "revisit", F.col("id") != F.col("latest.id")
    )
    block = F.when(F.col("revisit"), F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", "id"),
        line("WARC-Date", _iso("captured")),
        line("WARC-Target-URI", "uri"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            F.col("revisit"),
            F.concat(
                line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                line("WARC-Refers-To", "latest.id"),
                line("WARC-Refers-To-Target-URI", "latest.uri"),
                line("WARC-Refers-To-Date", _iso("latest.captured")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # A record ends with two line ends: the writer's separator. Bytes are written as they are.
    records.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").text(warc_folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        at += 4


def read_archives(spark: SparkSession, warc_folder: str) -> DataFrame:
    """One row per record of all WARC files below ``warc_folder``.

    ``record_id, record_type, uri, captured, payload_digest, payload_bytes,
    refers_to, refers_to_captured``. Digest and size come from the payload itself; a
    revisit has none, so its header's digest and its HTTP head's length stand for it.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = []
                for fields, block in warc_records(unpacked(content)):
                    head, payload = http_parts(block)
                    digest, size = payload_digest(payload), len(payload)
                    if fields["warc-type"] == "revisit":
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        told = [x.split(b":")[1] for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                        size = int(told[0]) if told else None
                    rows.append(
                        (
                            fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                            fields["warc-date"], digest, size, fields.get("warc-refers-to"), fields.get("warc-refers-to-date"),
                        )
                    )
                found = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORDS.split(", ")])
                found["payload_bytes"] = found["payload_bytes"].astype("Int64")
                yield found

    text = RECORDS.replace("timestamp", "string")
    return _files(spark, warc_folder).mapInPandas(parse, text).select(
        *[F.col(n).cast(t) for n, t in (x.split() for x in RECORDS.split(", "))]
    )
