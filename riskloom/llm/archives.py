"""Web archives (WARC) compressed with Zstandard: one frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; each record
is a frame of its own.  Spark's text writer makes the files, so a task that is
repeated cannot leave half an archive: every line is a frame, and the line
separator is an empty skippable frame, which readers pass over.

Records with equal payloads are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.

Defined results for odd rows: a null page is an empty payload; a null address is
left out; pages shorter than ``least`` bytes are always stored; repeated ids
give repeated records.  A damaged archive raises an error that names it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

#: Skippable frames: one magic number for the dictionary, one for the separator.
DICTIONARY_MAGIC, SEPARATOR = 0x184D2A5D, "P*M\x18\0\0\0\0"
#: Bytes given to the decoder at once.
PIECE = 1 << 16
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def train_dictionary(pages: DataFrame, samples: int = 500, size: int = 32_768) -> bytes:
    """A dictionary from the start of at most ``samples`` pages; empty if they are too few to learn from."""
    chosen = pages.where("octet_length(html) > 0").select("page_id").orderBy(F.xxhash64("page_id")).limit(samples)
    rows = pages.join(F.broadcast(chosen.distinct()), "page_id").select(F.substring("html", 1, 8192).alias("html")).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [r.html.encode("utf-8", "replace") for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A record with its headers; a revisit has no block."""
    block = b"" if refers_to is not None else (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)) + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD; raises ValueError if headers or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not gap or version != "WARC/1.1" or int(fields["Content-Length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("a record's version or length is wrong")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])
    number = {k: int(re.fullmatch(r"<urn:page:(-?\d+)>", fields[k])[1]) for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:-4].partition(b"\r\n\r\n")[2]
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("a payload does not match its length and digest")
    return number["WARC-Record-ID"], fields.get("WARC-Target-URI"), payload, size, digest, fields["WARC-Type"], number.get("WARC-Refers-To")


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each frame."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(view[8 : 8 + size].tobytes()))
            at += 8 + size
            continue
        frame, out = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            piece = view[at : at + PIECE]
            out.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(out)


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"", least: int = 100, per_file: int = 5_000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives of at most ``per_file`` - 1 records below ``path``."""
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = staged(keyed.where(F.octet_length("payload") >= least).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared_payloads")
    records = keyed.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))) \
        .select("page_id", "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        packer = zstandard.ZstdCompressor(level=3, **known)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        written = 0
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                if written % per_file == 0:  # the writer begins a new file here
                    out.append(lead)
                    written += 1
                out.append(packer.compress(record_bytes(r.page_id, r.url, bytes(r.payload), r.digest,
                                                        None if r.refers_to is None else int(r.refers_to), date)))
                written += 1
            yield pd.DataFrame({"frame": out})

    records.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value")) \
        .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, with the columns of RECORD; headers, lengths and digests are checked."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                try:
                    for record in read_frames(content):
                        rows.append(parse_record(record))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                            rows = []
                except (ValueError, KeyError, TypeError, zstandard.ZstdError) as e:
                    raise ValueError(f"{name}: {e}") from e
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    columns = [c.split()[0] for c in RECORD.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(parse, RECORD)
