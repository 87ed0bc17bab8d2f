import hashlib
import io
from datetime import datetime

import pytest
import zstandard

from fundloom.llm import queries
from fundloom.llm.warc import read_archives, resolve_revisits, write_archives
from fundloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    read_records,
    build_skippable_frame,
)
from tests.llm.support import generate_words
from tests.support import create_df, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, payload int"
CAPTURE_TIME = datetime(2024, 7, 1)
LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def record(block: bytes, *extra_headers: str, length: int | None = None) -> bytes:
    """Build a raw WARC record independently of the library's writer."""
    headers = [
        "WARC/1.0",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:x:1>",
        "WARC-Date: 2024-07-01T00:00:00Z",
        *extra_headers,
    ]
    return (
        "\r\n".join(
            [*headers, f"Content-Length: {length or len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def read(archive: bytes, max_record_bytes: int = 1 << 20) -> list:
    return list(read_records(io.BytesIO(archive), len(archive), max_record_bytes))


def make_listing_row(
    page_id: int | None, html: str, refers_to: int | None = None
) -> tuple:
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(html.encode()),
        hashlib.sha1(html.encode()).hexdigest(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_from_leading_frame(store):
    blocks = [" ".join(generate_words(seed, 60)).encode() for seed in range(200)]
    dictionary = zstandard.train_dictionary(2000, [record(block) for block in blocks])
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(record(block))
        for block in blocks
    ]
    archive = build_skippable_frame(
        store(dictionary.as_bytes()), DICTIONARY_MAGIC
    ) + build_skippable_frame(b"other").join(frames)
    assert [parsed.payload for parsed in read(archive)] == blocks
    assert [parsed.offset for parsed in read(archive)] == [
        archive.index(frame) for frame in frames
    ]
    assert read(frames[0])[0].error


# Every frame below is intentionally corrupt.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (zstandard.compress(record(b"abc", length=2)), "content-length"),
        (zstandard.compress(record(b"abc")[:-4]), "content-length"),
        (zstandard.compress(record(b"a") + record(b"b")), "content-length"),
        (
            zstandard.compress(record(b"a").replace(b"WARC-Date", b"Other")),
            "lacks warc-date",
        ),
        (zstandard.compress(record(b"a", "no colon")), "colon"),
        (
            zstandard.compress(record(b"a", "WARC-Block-Digest: sha1:AAAA")),
            "warc-block-digest",
        ),
        (zstandard.compress(b"<html>"), "version"),
        (zstandard.compress(record(bytes(2 << 20))), "more than"),
        (
            zstandard.ZstdCompressor(write_checksum=True).compress(record(b"a"))[:-4]
            + b"0000",
            "checksum",
        ),
        (b"stray bytes", "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_frame_is_reported_without_affecting_other_records(damaged, error):
    before, corrupt, after = read(
        zstandard.compress(record(b"before"))
        + damaged
        + zstandard.compress(record(b""))
    )
    assert (before.payload, corrupt.payload, after.payload) == (b"before", None, b"")
    assert error in corrupt.error


def test_reports_truncated_archive_and_merges_folded_or_repeated_headers():
    frame = zstandard.compress(record(b"a", "Note: one", " two", "NOTE: three"))
    first, second = read(frame + frame[:-3])
    assert first.headers["note"] == "one two, three"
    assert "ends within a frame" in second.error


def test_pages_round_trip_with_revisit_records_for_duplicates_of_at_least_1000_bytes(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = "\r\n\r\nWARC/1.1\r\n".join(generate_words("long", 200_000))
    rows = [
        (1, "http://a.example/", large_html),
        (9, None, large_html),
        (4, "http://b.example/ä b\r\nX: y", large_html),
    ]
    rows += [
        (2, "u", small_html),
        (3, "u", small_html),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", long_html),
        (7, "u", long_html),
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(*row, 0) for row in [*rows, (None, "u", large_html)]]
    )
    write_archives(pages_df, str(tmp_path / "crawl"), CAPTURE_TIME)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "crawl")))
    assert collect_rows(records_df, *LISTING_COLUMNS) == [
        *(
            make_listing_row(None, large_html),
            make_listing_row(1, large_html, 9),
            make_listing_row(2, small_html),
            make_listing_row(3, small_html),
            make_listing_row(4, large_html, 9),
        ),
        *(
            make_listing_row(5, ""),
            make_listing_row(6, ""),
            make_listing_row(7, long_html),
            make_listing_row(9, large_html),
        ),
    ]
    urls = dict(collect_rows(records_df, "page_id", "url"))
    assert (urls[4], urls[9]) == (
        "http://b.example/%C3%A4%20b%0D%0AX:%20y",
        "about:blank",
    )


def test_archives_are_valid_zstandard_and_streamed_read_matches_whole_file_read(
    spark, sample_books, tmp_path
):
    pages = queries.read_corpus_table(spark, sample_books, "pages").collect()
    records_df = queries.archived_pages(
        spark, sample_books, output=str(tmp_path / "a crawl")
    )
    assert collect_rows(records_df, *LISTING_COLUMNS) == sorted(
        make_listing_row(page.page_id, page.html) for page in pages
    )

    (archive,) = (
        path.read_bytes() for path in (tmp_path / "a crawl").glob("*.warc.zst")
    )
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert decompressor.stream_reader(archive, read_across_frames=True).read().count(
        b"WARC/1.1\r\n"
    ) == len(pages)

    whole_file_df, streamed_df = (
        read_archives(spark, f"{tmp_path}/a crawl", whole_file_bytes=size)
        for size in (1 << 30, 0)
    )
    assert collect_rows(streamed_df, "offset", "payload") == collect_rows(
        whole_file_df, "offset", "payload"
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_df(spark, PAGE_SCHEMA), str(tmp_path / "crawl"), CAPTURE_TIME)
    assert resolve_revisits(read_archives(spark, str(tmp_path / "crawl"))).isEmpty()
