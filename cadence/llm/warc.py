"""Web archives in Zstandard: one frame per record, the dictionary in front.

A file starts with a skippable frame that holds the dictionary of all its
records; each WARC record then is a frame of its own. Pages whose payload another
page has already are written as revisits without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 400              # pages that the dictionary is trained on
HASHES = 1 << 60
SAMPLE_CHARS = 20_000           # of each of them
FILE_BYTES = 256 << 20          # a file is closed beyond this size
READ_BYTES = 64 << 10
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
READ_SCHEMA = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary, error string")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def sampled_hashes(distinct: int) -> int:
    """How many of HASHES values let about SAMPLE_PAGES of ``distinct`` pages through."""
    return HASHES * SAMPLE_PAGES // max(distinct, SAMPLE_PAGES)


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A dictionary from at most about SAMPLE_PAGES distinct pages chosen by hash;
    empty if there is too little text to train one."""
    texts = pages.where(F.length(html_col) > 0)
    distinct = texts.agg(F.approx_count_distinct(F.xxhash64(html_col))).first()[0]
    chosen = texts.where(F.pmod(F.xxhash64(html_col), F.lit(HASHES)) < sampled_hashes(distinct))
    samples = chosen.select(F.substring(html_col, 1, SAMPLE_CHARS).alias("t")).distinct().orderBy(F.xxhash64("t")).limit(2 * SAMPLE_PAGES)
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, [r.t.encode() for r in samples.collect()]).as_bytes()
    except zstd.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Fields of one record; ``error`` says which header or length is wrong."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    missing = [name for name in REQUIRED if name not in fields]
    if not re.fullmatch(r"WARC/1\.[01]", lines[0]) or missing:
        return {"error": f"header: {lines[0][:40]!r}, missing {missing}"}
    length = fields["Content-Length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return {"error": f"record length: {length!r} stated, {len(rest) - 4} found"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"\r\nContent-Length: (\d+)", http)
    kind, digest = fields["WARC-Type"], fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    found = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
             "payload_bytes": int(stated[1]) if stated else None, "payload_digest": digest,
             "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}
    if kind == "response" and (found["payload_bytes"] != len(payload) or digest != digest_of(payload)):
        found["error"] = "payload: length or digest differs from the header"
    return found


def frames(stream) -> Iterator[bytes]:
    """Decoded frames of an archive, one at a time."""
    data, options = stream.read(READ_BYTES), {}
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := stream.read(READ_BYTES)):
            data += more
        raw, data = data[8:8 + size], data[8 + size:]
        if raw[:4] == b"\x28\xb5\x2f\xfd":          # the dictionary may itself be compressed
            raw = zstd.ZstdDecompressor().decompressobj().decompress(raw)
        options["dict_data"] = zstd.ZstdCompressionDict(raw)
    decoder = zstd.ZstdDecompressor(**options)
    while data or (data := stream.read(READ_BYTES)):
        frame, parts = decoder.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := stream.read(READ_BYTES)):
                raise zstd.ZstdError("the last frame is cut off")
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str, smallest_revisit: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row to archives in ``folder`` and return their paths.

    Null html is an empty payload. Of records with equal payloads of at least
    ``smallest_revisit`` bytes, that with the largest id is the response and the
    others revisit it. Rows with a null id, and exact repeats of a row, are
    responses. ``folder`` is a path or URI that all executors reach; a file left by
    a failed task is not among the returned ones.
    """
    dictionary = train_dictionary(pages, html_col)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    shared = stored(rows.where(F.octet_length("html") >= smallest_revisit).groupBy(digest.alias("digest"))
                    .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    joined = rows.withColumn("digest", digest).join(shared, "digest", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base)
        given = {"dict_data": zstd.ZstdCompressionDict(dictionary)} if dictionary else {}
        encoder = zstd.ZstdCompressor(level=3, **given)
        out, name, size, n = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, other in batch[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                if out is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = files.open_output_stream(f"{base}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page_id, other = (None if pd.isna(x) else int(x) for x in (page_id, other))
                size += out.write(encoder.compress(record(page_id, url, html.encode(), other, date))) or 0
                n += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    # as text: pandas turns integers beside nulls into floats, which round ids above 2 ** 53
    ids = joined.select(F.col("page_id").cast("string"), "url", "html",
                        F.when(F.col("first") != F.col("page_id"), F.col("first")).cast("string").alias("refers_to"))
    return stored(ids.mapInPandas(write, "path string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """A row per record of the archives in column ``path``.

    ``error`` is null for a sound record. A file that breaks off yields its sound
    records and a last row with the error. Revisits have no ``payload``; their
    ``payload_bytes`` and ``payload_digest`` are those of the full payload.
    """
    fields = [f.split()[0] for f in READ_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            files, name = pafs.FileSystem.from_uri(path)
            found, size = [], 0
            with files.open_input_stream(name) as stream:
                try:
                    for raw in frames(stream):
                        found.append(parse(raw))
                        size += len(raw)
                        if size >= 8 << 20:
                            yield as_frame(found)
                            found, size = [], 0
                except zstd.ZstdError as e:
                    found.append({"error": str(e)})
            yield as_frame(found)

    def as_frame(found: list[dict]) -> pd.DataFrame:
        frame = pd.DataFrame([[x.get(f) for f in fields] for x in found], columns=fields, dtype=object)
        return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    files = max(archives.count(), 1)
    return archives.select("path").repartition(files).mapInPandas(read, READ_SCHEMA)
