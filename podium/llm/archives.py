"""Converts web archives in the old ARC format to WARC, and reads WARC files.

An ARC file opens with a record that states its version and the fields of the
header lines to come; every record is then one header line and as many bytes
as it declares. The WARC records get identifiers, timestamps, types and
payload digests derived from those. A payload that another record holds in
full is left out, and its record refers to that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import materialize

# Field names of ARC header lines by version, for files whose first record doesn't list them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}

# Shorter payloads are stored again rather than referred to.
LEAST_REVISITED_BYTES = 1000

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records are handed on once they hold so many bytes.
BATCH_BYTES = 4 << 20

ARC_SCHEMA = ("file string, offset long, uri string, ip string, date string, content_type string, "
              "payload_digest string, payload_bytes long, head_bytes int, block binary")
WARC_SCHEMA = ("record_id string, type string, uri string, date string, refers_to string, "
               "payload_digest string, payload_bytes long, http_head string, payload binary")
_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _head_bytes(block: bytes) -> int:
    """The length of the HTTP header that a block begins with, with the blank line after it."""
    if not block.startswith(b"HTTP/"):
        return 0
    end = re.search(rb"\r?\n\r?\n", block)
    return end.end() if end else len(block)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(name: str, content: bytes) -> Iterator[dict[str, Any]]:
    """The records of an ARC file, packed or not, without the one that describes the file.

    Lines that are no header line for the file's version are passed over, so
    reading goes on after a damaged record. A block cut off at the end of the
    file is given as far as it goes.
    """
    file, fields = _open(content), ARC_FIELDS["1"]
    while True:
        offset = file.tell()
        line = file.readline()
        if not line:
            return
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        opens = values[0].startswith("filedesc:")
        names = ARC_FIELDS["1"] if opens and len(values) == 5 else ARC_FIELDS["2"] if opens else fields
        record = dict(zip(names, values))
        if len(values) != len(names) or not record["Archive-length"].isdecimal() or not record["Archive-date"].isdecimal():
            continue
        block = file.read(int(record["Archive-length"]))
        if opens:
            version, _, listed = block.decode("utf-8", "replace").partition("\n")
            listed = listed.split("\n")[0].split()
            fields = listed if {"URL", "Archive-date", "Archive-length"} <= set(listed) else ARC_FIELDS.get(version[:1], fields)
            continue
        head = _head_bytes(block)
        yield {"file": name, "offset": offset, "uri": record["URL"], "ip": record.get("IP-address"), "date": record["Archive-date"],
               "content_type": record.get("Content-type"), "payload_digest": payload_digest(block[head:]), "payload_bytes": len(block) - head,
               "head_bytes": head, "block": block}


def parse_warc(name: str, content: bytes) -> Iterator[dict[str, Any]]:
    """The records of a WARC file. Digest and size are computed where the payload is there, else taken from the header."""
    file = _open(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := file.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            header[key.lower()] = value.strip()
        block = file.read(int(header["content-length"]))
        head, revisit = _head_bytes(block), header["warc-type"] == "revisit"
        yield {"record_id": header["warc-record-id"], "type": header["warc-type"], "uri": header.get("warc-target-uri"), "date": header.get("warc-date"),
               "refers_to": header.get("warc-refers-to"), "http_head": block[:head].decode("utf-8", "replace"), "payload": None if revisit else block[head:],
               "payload_digest": header.get("warc-payload-digest") if revisit else payload_digest(block[head:]),
               "payload_bytes": int(header.get("x-payload-length", 0)) if revisit else len(block) - head}


def _read(spark: SparkSession, folder: str, parse: Callable[[str, bytes], Iterator[dict[str, Any]]], schema: str) -> DataFrame:
    arrow = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in schema.split(", "))])

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size = [], 0
                for row in parse(name, content):
                    rows.append(row)
                    size += 500 + row["payload_bytes"]
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files in a folder (ARC_SCHEMA). A file is read by one task, record by record."""
    return _read(spark, folder, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder (WARC_SCHEMA); the payload of a revisit is null."""
    return _read(spark, folder, parse_warc, WARC_SCHEMA)


def _record_id() -> Column:
    """An identifier that depends on the record's content and place only, so a repeated task gives the same one."""
    digits = F.md5(F.concat_ws(" ", "uri", "date", "payload_digest", F.element_at(F.split("file", "/"), -1), "offset"))
    parts = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *parts)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, rank: Column | None = None) -> None:
    """Writes every record of the ARC files as a WARC record, into a new folder.

    Of records with equal payloads of LEAST_REVISITED_BYTES or more, the one of the highest
    `rank` (default: the date; nulls are lowest; ties by identifier) keeps the payload and the
    others become revisits of it. Records that are no web responses become resources.
    """
    records = read_arc(spark, arc_folder).withColumn("record_id", _record_id()).withColumn("rank", F.col("date") if rank is None else rank)
    same = ["payload_digest", "payload_bytes"]
    place = F.struct(F.col("rank").isNotNull().alias("known"), "rank", "record_id")
    small = materialize(records.where(F.col("payload_bytes") >= LEAST_REVISITED_BYTES).select("record_id", *same, place.alias("place")))
    kept = small.groupBy(*same).agg(F.max("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = small.join(kept, same).where("place <> kept").select("record_id", F.col("kept.record_id").alias("refers_to"))
    rows = records.join(revisits, "record_id", "left")

    revisit, web = F.col("refers_to").isNotNull(), F.col("head_bytes") > 0
    block = F.when(revisit, F.substring("block", F.lit(1), F.col("head_bytes"))).otherwise(F.col("block"))
    kind = F.when(revisit, "revisit").when(web, "response").otherwise("resource")
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    optional = lambda name, value: F.coalesce(field(name, value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", kind), field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", date),
        field("WARC-Target-URI", F.col("uri")), optional("WARC-IP-Address", F.col("ip")), field("WARC-Payload-Digest", F.col("payload_digest")),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")), optional("WARC-Refers-To", F.col("refers_to")),
        F.when(revisit, field("WARC-Profile", F.lit(PROFILE))).otherwise(""),
        field("Content-Type", F.when(web, "application/http; msgtype=response").otherwise(F.coalesce("content_type", F.lit("application/octet-stream")))),
        field("Content-Length", F.length("block_out").cast("string")), F.lit(RECORD_END))
    # The text writer passes bytes on as they are, and its line end is what closes a WARC record.
    rows = rows.withColumn("block_out", block).select(F.concat(header.cast("binary"), F.col("block_out")).cast("string").alias("value"))
    rows.write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder)


def with_referred(records: DataFrame, column: str) -> DataFrame:
    """`records` with referred_<column>: for a revisit, the value of `column` in the record it refers to."""
    kept = records.where("refers_to IS NULL").select(F.col("record_id").alias("_kept"), F.col(column).alias(f"referred_{column}"))
    revisits = records.where("refers_to IS NOT NULL")
    return (records.where("refers_to IS NULL").withColumn(f"referred_{column}", F.lit(None).cast(records.schema[column].dataType))
            .unionByName(revisits.join(kept, F.col("refers_to") == F.col("_kept"), "left").drop("_kept")))


def hex_digest(digest: Column) -> Column:
    """A digest as WARC writes it, `sha1:` and base 32, in bare lower-case hexadecimal digits."""
    places = F.transform(F.sequence(F.lit(6), F.lit(34), F.lit(4)), lambda at: F.substring(digest, at, F.lit(4)))
    value = lambda group, k: F.instr(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.substring(group, k, 1)) - 1
    number = lambda g: value(g, 1) * 32768 + value(g, 2) * 1024 + value(g, 3) * 32 + value(g, 4)
    return F.array_join(F.transform(places, lambda g: F.lower(F.lpad(F.hex(number(g)), 5, "0"))), "")
