"""WARC archives: write captures, read them back, and join their records again.

Every capture is written as three records: the request, the response (or a revisit of an
earlier capture with the same payload) and metadata.  Request and metadata name the
response in ``WARC-Concurrent-To``; reading groups the records by that id and gives one
nested row per capture.

Every record is a gzip member of its own, as readers of such archives expect.  Tasks write
archives of bounded size straight to the shared folder under fresh names; only names in the
stored list of finished archives are read, so a repeated task leaves no doubles.

Payloads are compared by SHA-1 and length.  Of equal payloads of at least
``MIN_REVISIT_BYTES`` the capture with the largest ``page_id`` is the response.  A null html
is an empty payload, a null url is left out of the record.  An empty table writes no archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.stored import stored
from demandcast.session import work_dir
from demandcast.tables import read_table

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
END = b"\r\n\r\n"


def file_system(folder: str):
    """The file system of a folder and the folder's path in it."""
    from pyarrow import fs

    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def record(kind: str, page_id: int, headers: dict[str, str | None], body: bytes) -> bytes:
    """One record as a gzip member."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id(kind, page_id), "WARC-Date": "1970-01-01T00:00:00Z", **headers,
             "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return gzip.compress(head.encode() + b"\r\n" + body + END, compresslevel=2, mtime=0)


def record_id(kind: str, page_id: int) -> str:
    """The id of a capture's record; a revisit stands where a response would."""
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{'response' if kind == 'revisit' else kind}/{page_id}')}>"


def capture(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """The three records of one capture."""
    target = None if url is None else "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    common = {"WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}"}
    kind = "response" if refers_to is None else "revisit"
    more = {} if refers_to is None else {"WARC-Refers-To": record_id("response", refers_to), "WARC-Profile": PROFILE}
    joint = {"WARC-Target-URI": target, "WARC-Concurrent-To": record_id(kind, page_id)}
    about = f"page-id: {page_id}\r\npayload-bytes: {len(payload)}\r\n"
    return b"".join([
        record("request", page_id, joint | {"Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1" + END),
        record(kind, page_id, common | more | {"Content-Type": "application/http; msgtype=response"}, http + payload * (refers_to is None)),
        record("metadata", page_id, joint | {"Content-Type": "application/warc-fields"}, about.encode())])


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; the stored list of their names."""
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest") \
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        out, held, names = None, 0, []
        for rows in batches:
            for page_id, url, payload, digest, refers_to in rows.itertuples(index=False):
                if out is None or held >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, held = system.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
                data = capture(page_id, url, bytes(payload), digest, None if pd.isna(refers_to) else int(refers_to))
                out.write(data)
                held += len(data)
        if out is not None:
            out.close()
        yield pd.DataFrame({"name": pd.Series(names, dtype=str)})

    wanted = joined.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(wanted.mapInPandas(archive, "name string"), "warc-names")


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []


RECORD = ("record_id string, type string, capture_id string, url string, refers_to string, digest string, fields string, "
          "body binary, body_bytes long, body_digest string")


def read(names: DataFrame, folder: str, bodies: bool = True) -> DataFrame:
    """Every record of the archives ``names``; without ``bodies`` payloads are only measured."""
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for rows in batches:
            for name in rows["name"]:
                out, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for data in members(stream):
                        out.append(parsed(data, bodies))
                        held += len(data) if bodies else 500
                        if held > 8 << 20:
                            yield pd.DataFrame(out, columns=COLUMNS)
                            out, held = [], 0
                yield pd.DataFrame(out, columns=COLUMNS)

    # A stated number of partitions: the names are so short that Spark would otherwise give all archives to one task.
    return names.repartition(max(names.count(), 1), "name").mapInPandas(records, RECORD)


COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def parsed(data: bytes, bodies: bool) -> tuple:
    """One record as a row of ``RECORD``."""
    head, _, rest = data.partition(END)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body, kind = rest[: int(headers["Content-Length"])], headers["WARC-Type"]
    fields = body.decode() if kind == "metadata" else None
    payload = body.partition(END)[2] if kind == "response" else b""
    return (headers["WARC-Record-ID"], kind, headers.get("WARC-Concurrent-To", headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
            headers.get("WARC-Refers-To"), headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, fields,
            payload if bodies and kind == "response" else None, len(payload), hashlib.sha1(payload).hexdigest() if kind == "response" else None)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: page_id, and its request, response and metadata records."""
    row = F.struct(*[c for c in records.columns if c != "capture_id"])
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), row), ignorenulls=True)
    joined = records.groupBy("capture_id").agg(part("request").alias("request"), part("response", "revisit").alias("response"),
                                               part("metadata").alias("metadata"))
    return joined.withColumn("page_id", F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and tell how each capture is kept."""
    folder = work_dir(spark, "warc")
    names = write(read_table(spark, data_dir, "pages"), folder)
    found = stored(captures(read(names, folder, bodies=False)), "captures")
    kept = found.where("response.type = 'response'").select(F.col("capture_id").alias("refers"), F.col("page_id").alias("refers_to"))
    size = F.regexp_extract("metadata.fields", r"payload-bytes: (\d+)", 1).cast("long")
    whole = F.col("response.type") == "response"
    return found.withColumn("refers", F.col("response.refers_to")).join(kept, "refers", "left").select(
        "page_id", F.when(whole, F.col("response.body_bytes")).otherwise(size).alias("payload_bytes"),
        F.when(whole, F.col("response.body_digest")).otherwise(F.col("response.digest")).alias("payload_digest"),
        F.col("response.type").alias("record_type"), "refers_to")
