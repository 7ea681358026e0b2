"""Web archives (WARC): writing, normalising and reading.

Many tools compress a whole archive as one gzip stream, so that a record can
only be reached by inflating everything before it.  :func:`normalise` inflates
each such file once, from start to end, and rewrites every record as a gzip
member of its own; a sidecar index holds each member's place, so any record
can be read alone.

Files are read and written through Spark or Arrow's file systems, so archives
can lie in any store that both reach.  A task handles whole files as streams
and holds one record at a time.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.staging import staged

BREAK = "\r\n"
RECORD_END = 2 * BREAK
# Payloads shorter than this are stored each time.
MIN_SHARED_BYTES = 100
GZIP_MEMBER = 31
COMPRESSION_LEVEL = 6

INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
           "payload_digest string")


def _file(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages (page_id, url, html)`` as WARC files below ``path``, each one gzip stream.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is stored in full and the others as revisits of it, without
    the payload; rows that repeat that id are stored in full too.  Null html is an
    empty payload; null urls are empty; pages without an id are never referred to.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(
        F.coalesce(F.col("url").cast("string"), F.lit("")), "[\r\n]", " ").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    shared = rows.where((F.col("size") >= MIN_SHARED_BYTES)).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n")
    # As a table of its own, so that Spark can split the pages of a very frequent payload.
    rows = rows.join(staged(shared, "repeated-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
                    line("Content-Length", F.col("size").cast("string")), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def head(length: Column) -> Column:
        return F.concat(
            F.lit(f"WARC/1.0{BREAK}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            line("WARC-Record-ID", name(F.col("page_id"))), F.when(revisit, line("WARC-Refers-To", name(F.col("first")))).otherwise(""),
            line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"), line("Content-Length", length.cast("string")), F.lit(BREAK))

    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    # The sink compresses each file as a whole and ends every record with the two line breaks the format asks for.
    rows.select(F.concat(head(size), block)).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated archive, each with its headers."""
    held, need, found, end = bytearray(), 0, {}, (2 * BREAK).encode()
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            if not need:
                skip = len(held) - len(held.lstrip(b"\r\n"))
                del held[:skip]
                at = held.find(end)
                if at < 0:
                    break
                found = headers(bytes(held[:at]))
                need = at + len(end) + int(found.get("content-length", 0))
            else:
                yield found, bytes(held[:need])
                del held[:need]
                need = 0
    if need or held.strip():
        raise ValueError("the archive ends inside a record")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites the gzip archives in ``source`` with one member per record and returns their index.

    Archives go to ``target/archives`` under their old names with ``.warc.gz``; the
    index ``(archive, offset, length, record_id, record_type)`` goes to ``target/index``.
    A file appears whole or not at all: a task writes under a name of its own
    and renames at the end, so a repeated task replaces equal content.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.col("_metadata.file_name").alias("name"), F.col("value").cast("binary"))
    folder = f"{target}/archives"
    store, path = _file(folder)
    store.create_dir(path, recursive=True)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((name, b"\n".join([*own, b""])) for batch in batches for name, own in _runs(batch))
        current = next(pieces, None)
        while current:
            name = current[0]

            def chunks() -> Iterator[bytes]:
                nonlocal current
                while current and current[0] == name:
                    yield current[1]
                    current = next(pieces, None)

            archive = f"{folder}/{re.sub(r'([.](txt|warc))?([.]gz)?$', '', name)}.warc.gz"
            store, path = _file(archive)
            own, at, rows = f"{path}.{TaskContext.get().taskAttemptId()}", 0, []
            with store.open_output_stream(own, compression=None) as out:
                for head, record in split_records(chunks()):
                    packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, GZIP_MEMBER)
                    member = packer.compress(record + RECORD_END.encode()) + packer.flush()
                    out.write(member)
                    rows.append((archive, at, len(member), head.get("warc-record-id"), head.get("warc-type")))
                    at += len(member)
            store.move(own, path)
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[x.split()[0] for x in INDEX.split(", ")])

    lines.mapInArrow(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The lines of a batch by file."""
    names, lines = batch.column(0).dictionary_encode(), batch.column(1).to_pylist()
    codes = names.indices.to_numpy()
    cuts = [0, *((codes[1:] != codes[:-1]).nonzero()[0] + 1).tolist(), len(codes)] if len(codes) else []
    for begin, end in zip(cuts, cuts[1:]):
        yield names.dictionary[int(codes[begin])].as_py(), lines[begin:end]


def read_records(index: DataFrame) -> DataFrame:
    """What each indexed record holds, read from its own gzip member.

    The size and digest of a stored payload are those of the bytes read; a
    revisit has them from its headers.  A member that is no such record is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    if source:
                        source.close()
                    store, path = _file(archive)
                    name, source = archive, store.open_input_file(path)
                data = zlib.decompress(source.read_at(length, offset), GZIP_MEMBER)
                (head, record), = split_records(iter([data]))
                _, _, block = record.partition(RECORD_END.encode())
                http, _, payload = block.partition(RECORD_END.encode())
                revisit = head["warc-type"] == "revisit"
                rows.append((
                    head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), head.get("warc-target-uri"),
                    int(headers(http)["content-length"]) if revisit else len(payload),
                    head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()))
            if rows:
                kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[x.split()[0] for x in RECORDS.split(", ")])
        if source:
            source.close()

    return index.select("archive", "offset", "length").mapInArrow(read, RECORDS)
