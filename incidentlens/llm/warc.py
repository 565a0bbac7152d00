"""Web archives (WARC 1.1) with an index of the byte range of every record.

Each record is a gzip member of its own, as is usual for archives, so any of
them can be read alone and common tools read whole files. Tasks write one file
an archive, to any file system that pyarrow can write to, and return where each
record lies. Readers pick records from that index, sort their byte ranges, and
fetch ranges that lie close together in one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.llm.tables import let_workers_import, read_table
from incidentlens.session import new_output_dir

# Payloads from this size on are stored once; later copies refer to the first.
SHARED_FROM_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
COMPRESSION = 6
RECORD_END = "\r\n\r\n"
# Ranges closer than this are read together, up to so much at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# What a task reads, about.
TASK_BYTES = 32 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
RECORD_ID = "urn:x-page:"


def _lines(*lines: str | Column) -> Column:
    """Header lines; a NULL line is left out."""
    return F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines))


def _named(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _described(pages: DataFrame) -> DataFrame:
    """Pages with their payload's size and digest, and a hash that tells rows of equal id apart."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", html.alias("html"), F.xxhash64("url", html).alias("hash"),
                        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))


def plan_records(described: DataFrame, shared_from: int = SHARED_FROM_BYTES) -> DataFrame:
    """Described pages with the page that each record ``refers_to``, NULL where it holds its payload.

    Of equal payloads of ``shared_from`` bytes or more, the one with the
    largest ``page_id`` is stored and the others are revisit records that refer
    to it. Pages that repeat that largest id are stored too, and so are
    pages of a group without any id.
    """
    kept = (described.where(F.col("payload_bytes") >= shared_from).groupBy("digest")
            .agg(F.max("page_id").alias("stored_as"), F.count("*").alias("copies"))
            .where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("stored_as")), F.col("stored_as"))
    return described.join(kept, "digest", "left").withColumn("refers_to", refers_to).drop("stored_as")


def _head() -> Column:
    """The text of a planned record up to its payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           _named("Content-Length", F.col("payload_bytes").cast("string"))), F.lit("\r\n\r\n"))
    # A URL may hold what a header line can't: those characters are escaped.
    url = F.regexp_replace(F.url_encode("url"), "%(3A|2F|3F|3D|26|23)", "%$1")
    header = _lines(
        "WARC/1.1",
        _named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _named("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        f"WARC-Date: {CAPTURED_AT}",
        _named("WARC-Target-URI", url),
        _named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _named("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        "Content-Type: application/http; msgtype=response",
        _named("Content-Length", (F.octet_length(http) + _payload_follows()).cast("string")),
    )
    return F.concat(header, F.lit("\r\n\r\n"), http)


def _payload_follows() -> Column:
    """Bytes of payload that a planned record holds."""
    return F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)


INDEX_SCHEMA = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"


def _writer(folder: str):
    """Write sorted records to one new file an archive, and return their index."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        written, file, name, offset = None, None, None, 0
        for batch in batches:
            places = []
            for archive, record in zip(batch.column("archive").to_pylist(), batch.column("record"), strict=True):
                if archive != written:
                    if file:
                        file.close()
                    # A task that runs again writes files of its own; the index names only those of one run.
                    name = f"{archive:05d}-{uuid.uuid4().hex}.warc.gz"
                    written, file, offset = archive, system.open_output_stream(f"{base}/{name}", compression=None), 0
                data = gzip.compress(record.as_py(), COMPRESSION, mtime=0)
                file.write(data)
                places.append((f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            files, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "digest")),
                 pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["page_id", "url", "digest", "file", "offset", "length"])
        if file:
            file.close()

    return write


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the pages' records to archives under ``path``; return their index.

    ``pages`` has ``page_id``, ``url`` and ``html`` (NULL counts as empty). The index, also kept under ``path``,
    has ``page_id``, ``url``, ``digest``, ``file``, ``offset`` and ``length``. Records go to archives by a hash, so
    that these are of like size, near ``archive_bytes`` of payload. Payloads are moved once, straight to their archive.
    """
    spark = pages.sparkSession
    let_workers_import(spark)
    described = _described(pages)
    plan_records(described.drop("html")).write.option("compression", "zstd").parquet(f"{path}/plan")
    records = spark.read.parquet(f"{path}/plan")
    archives = (records.agg(F.sum(_payload_follows())).first()[0] or 0) // archive_bytes + 1
    archive = F.pmod(F.xxhash64("page_id", "hash"), F.lit(archives)).alias("archive")
    order = ["page_id", "hash"]
    # A payload and the plan of its record meet in the archive's task, where the sorted window pairs them.
    together = records.select(archive, "*").unionByName(
        described.select(archive, *order, "html"), allowMissingColumns=True)
    payload = F.max("html").over(Window.partitionBy("archive", *order))
    record = F.concat(_head(), F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""), F.lit(RECORD_END))
    # Spark names its files with the file system they are on, which workers need to know.
    folder = records.inputFiles()[0].rpartition("/plan/")[0] + "/archives"
    (together.repartition(F.col("archive")).withColumn("payload", payload).where("digest IS NOT NULL")
     .sortWithinPartitions("archive", *order)
     .select("archive", F.col("page_id").cast("long"), "url", "digest", record.cast("binary").alias("record"))
     .mapInArrow(_writer(folder), INDEX_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def coalesce_ranges(ranges: list[tuple[int, int]], gap: int = GAP_BYTES,
                    most: int = READ_BYTES) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Group sorted ``(offset, length)`` ranges into reads of ``(start, end, ranges)``."""
    held: list[tuple[int, int]] = []
    for offset, length in ranges:
        if held and (offset - end > gap or offset + length - held[0][0] > most):
            yield held[0][0], end, held
            held = []
        end = offset + length if not held else max(end, offset + length)
        held.append((offset, length))
    if held:
        yield held[0][0], end, held


def parse_record(record: bytes) -> tuple:
    """Type, id, URL, digest, referred id, payload size and payload of a record."""
    header, _, block = record[:-len(RECORD_END)].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = fields["WARC-Record-ID"][len(RECORD_ID) + 1:-1]
    refers_to = fields.get("WARC-Refers-To")
    url = fields.get("WARC-Target-URI")
    return (fields["WARC-Type"], int(page) if page else None, url and unquote(url.replace("+", " ")),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            refers_to and int(refers_to[len(RECORD_ID) + 1:-1]), size,
            payload if fields["WARC-Type"] == "response" else None)


RECORD_SCHEMA = ("record_type string, page_id bigint, url string, digest string, refers_to bigint, "
                 "payload_bytes bigint, payload binary")


def read_records(selected: DataFrame) -> DataFrame:
    """Fetch the records that rows of the index stand for.

    Rows are sorted by file and offset, so that each task goes through its
    files once, from front to back.
    """
    let_workers_import(selected.sparkSession)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as archive:
                    ranges = list(zip(rows["offset"].tolist(), rows["length"].tolist(), strict=True))
                    for start, end, held in coalesce_ranges(ranges):
                        data = archive.read_at(end - start, start)
                        yield pd.DataFrame(
                            [parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in held],
                            columns=[x.split()[0] for x in RECORD_SCHEMA.split(", ")],
                        ).astype({"page_id": "Int64", "refers_to": "Int64"})

    stretch = F.floor(F.col("offset") / READ_BYTES)
    # Index rows are small, but what they stand for isn't: a set number of parts keeps Spark from joining them.
    parts = (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return (selected.select("file", "offset", "length").repartition(parts, "file", stretch)
            .sortWithinPartitions("file", "offset").mapInPandas(fetch, RECORD_SCHEMA))


def archive_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every page to web archives and return what the archives hold of it."""
    index = write_archives(read_table(spark, data_dir, "pages"), output or new_output_dir(spark, "warc"))
    return read_records(index).select(
        "page_id", "payload_bytes",
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), "record_type", "refers_to", "url")
