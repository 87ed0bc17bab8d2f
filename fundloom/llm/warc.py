"""Read and write Zstandard-compressed web archives (WARC) on any file system that Spark supports."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from io import BufferedReader, BytesIO
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from fundloom import storage
from fundloom.llm.batches import MAX_BATCH_BYTES, limit_arrow_batch_size
from fundloom.llm.frames import deduplicate_by_key
from fundloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_record,
    compute_labelled_digest,
    read_records,
    build_skippable_frame,
)
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize

WARC_EXTENSION = ".warc.zst"
PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Characters other than letters and digits that need no percent-encoding in a URI.
URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="

# Each archive's compression dictionary is trained on its first records.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_TRAINING_BYTES = 1 << 20
# Estimated size of a record excluding its payload, used when sizing batches.
HEADER_OVERHEAD_BYTES = 1000

RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, payload binary, error string"
_RECORD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.binary(),
    pa.string(),
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    whole_file_bytes: int = 64 << 20,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the `.warc.zst` files at `path` into one row per record (`archive`, `offset`, `headers`, `payload`).

    Header names are lowercased, and the values of a repeated header are joined with commas. Checksums, digests,
    mandatory headers and lengths are validated. A record that is invalid or exceeds `max_record_bytes` produces a row
    with an `error` instead of headers and payload, and the rest of the archive is still read. Empty archives produce
    no rows.

    Spark loads archives of up to `whole_file_bytes` in full. Larger ones are streamed record by record through Arrow's
    file systems, which support local, HDFS, S3 and GCS paths.
    """
    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_EXTENSION}")
        .load(path)
    )
    is_small = col("length") <= whole_file_bytes
    small_files = files.filter(is_small)
    large_files = files.filter(~is_small).withColumn("content", lit(None))
    return (
        small_files.union(large_files)
        .drop("modificationTime")
        .mapInArrow(partial(_read_archive_batches, max_record_bytes), RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, *, min_revisit_bytes: int = 1000
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to the folder `path`, with one archive per partition.

    The payload is the full HTML encoded as UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the largest id is written as a response and the others as revisits of it. A missing
    URL becomes `about:blank`. Pages with a null id are always responses. If several rows share an id, only the one
    with the greatest `html` is written. Other columns are ignored, and empty input produces one empty archive.
    `captured_at` must be in UTC.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    is_revisit_eligible = (length(payload) >= min_revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        "url",
        payload.alias("payload"),
        when(is_revisit_eligible, unhex(sha2(payload, 256))).alias("digest"),
    )
    original = F.max(struct("page_id", "url")).alias("original")
    digest_groups = pages.groupBy("digest").agg(
        original, count("digest").alias("copies")
    )
    # Materialize only the duplicated digests, so Spark knows this join side is small before it shuffles the pages.
    originals = materialize(digest_groups.filter(col("copies") > 1).drop("copies"))

    limit_arrow_batch_size(spark)
    records = join_null_safe(pages, originals, ["digest"], "left").drop("digest")
    chunks = records.mapInArrow(
        partial(_compress_archive, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"), "chunk binary"
    )

    def write_chunks(folder: str) -> None:
        # The text writer passes bytes through unchanged, and only commits a task's file if the task succeeds.
        writer = chunks.select(col("chunk").cast("string")).write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(folder, compression="none", lineSep="\n")
        storage.change_extensions(spark, folder, WARC_EXTENSION)

    storage.publish(spark, path, write_chunks)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the `page_id`, `url`, `record_type`, and full payload size and SHA-1 of each response and revisit.

    A revisit takes its size and SHA-1 from the response it references, whose page id is given in `refers_to`. These
    are null if that response is not in `records`. Unreadable records are kept, with only `error` populated.
    """
    headers = col("headers")
    captures = materialize(
        records.filter(
            headers["warc-type"].isin("response", "revisit") | col("error").isNotNull()
        ).select(
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            when(headers["warc-type"] == "revisit", headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response_id"),
            "error",
        )
    )
    payload_info = struct("page_id", "payload_bytes", "payload_digest")
    is_revisit = col("record_type") == "revisit"
    responses = (
        captures.filter(~is_revisit)
        .groupBy("response_id")
        .agg(F.max(payload_info).alias("response"))
    )
    resolved_info = when(is_revisit, col("response")).otherwise(payload_info)
    return join_null_safe(captures, responses, ["response_id"], "left").select(
        "page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
        "error",
    )


def _read_archive_batches(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, batch_bytes = [], 0
        with (
            _open_archive(file["path"])
            if file["content"] is None
            else BytesIO(file["content"])
        ) as archive:
            for record in read_records(archive, file["length"], max_record_bytes):
                rows.append((file["path"], *record))
                batch_bytes += len(record.payload or b"") + HEADER_OVERHEAD_BYTES
                if batch_bytes >= MAX_BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, batch_bytes = [], 0
        if rows:
            yield _to_record_batch(rows)


def _open_archive(path: str) -> BufferedReader:
    file_system, location = pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return BufferedReader(file_system.open_input_file(location), MAX_BATCH_BYTES)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array(values, data_type)
        for values, data_type in zip(
            zip(*rows, strict=True), _RECORD_TYPES, strict=True
        )
    ]
    return pa.record_batch(
        columns, ["archive", "offset", "headers", "payload", "error"]
    )


def _compress_archive(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed archive in chunks, each ending in a skippable frame that wraps the text writer's newline."""
    records = (
        _format_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    newline_frame_header = build_skippable_frame(b"\n")[:-1]
    compressor = None
    for chunk in _chunk_records(records, DICTIONARY_TRAINING_BYTES):
        frames = []
        if compressor is None:
            dictionary = _train_dictionary(chunk)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary:
                frames.append(
                    build_skippable_frame(
                        zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
                    )
                )
        frames += map(compressor.compress, chunk)
        yield pa.record_batch({"chunk": [b"".join(frames) + newline_frame_header]})


def _chunk_records(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for record in records:
        chunk.append(record)
        chunk_bytes += len(record)
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _format_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, date),
        "WARC-Refers-To-Target-URI": _get_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _get_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_SAFE_CHARACTERS)


def _make_record_id(page: dict, date: str) -> str:
    """Return a deterministic record id, so that revisits written by other tasks can derive it.

    Pages with a null id are never referenced, so they get a random record id.
    """
    name = f"{_get_target_uri(page)} {page['page_id']} {date}"
    return f"<{(uuid.uuid4() if page['page_id'] is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"
