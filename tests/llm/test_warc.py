import io
import shutil
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import zstandard

from curarium.llm.queries import archived_pages
from curarium.llm.seekable_zstd import read_frame, read_seek_table
from curarium.llm.warc import write_archive
from tests.llm.brute_force import sha256
from tests.support import to_multiset, rows, table

SCHEMA = "page_id bigint, url, html"
PAGES = [
    *[(n, f"http://host.example/{n}", "é" * 50) for n in range(40, 10, -1)],
    *[(n, f"http://host.example/{n}", "x" * 99) for n in (5, 6)],
    *[(n, f"http://host.example/{n}", sha256(str(n)) * 9) for n in range(100, 200)],
    (1, None, None),
    (2, "http://host.example/ü b", ""),
    (
        3,
        "http://host.example/3",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0\U0001f9ec\r\n\r\n",
    ),
    (4, "http://host.example/4", "long " * 400_000),
]


@pytest.fixture(scope="module")
def archive(either, tmp_path_factory):
    pages_df = table(either, SCHEMA, *PAGES).coalesce(2)
    return write_archive(
        pages_df,
        str(tmp_path_factory.mktemp("archive")),
        frame_bytes=4000,
        bundle_bytes=5000,
    )


def test_archive_round_trips_pages(archive):
    assert rows(archive.pages()) == to_multiset(
        *[(page_id, url, html or "") for page_id, url, html in PAGES]
    )


def test_bundles_are_valid_zstd_with_independent_indexed_frames(archive):
    index = archive.index().collect()
    bundles = list(Path(archive.path, "bundles").iterdir())
    assert (
        2
        < len(bundles)
        < len({(entry.bundle, entry.frame) for entry in index})
        < len(PAGES)
    )
    for path in bundles:
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True)
            .read()
        )
        with pa.OSFile(str(path)) as file:
            frame_contents = [
                read_frame(file, frame) for frame in read_seek_table(file)
            ]
        assert b"".join(frame_contents) == decompressed
        for entry in (entry for entry in index if entry.bundle == path.name):
            record = frame_contents[entry.frame][entry.offset :][: entry.length]
            assert record.startswith(b"WARC/1.1\r\n")
            assert f"WARC-Record-ID: {entry.record_id}\r\n".encode() in record
        with pytest.raises(ValueError, match="seek table"):
            read_seek_table(pa.BufferReader(path.read_bytes()[:-1]))


def test_fetch_reads_only_the_target_frame_and_orphan_files_are_ignored(
    spark, tmp_path
):
    archive = write_archive(
        table(spark, SCHEMA, *PAGES[32:132]).coalesce(1),
        str(tmp_path),
        frame_bytes=4000,
    )
    (bundle,) = Path(archive.path, "bundles").iterdir()
    shutil.copy(bundle, bundle.with_name("orphan.warc.zst"))
    assert archive.records().count() == 100
    # Corrupt the first frame to verify that fetching the last record does not read it.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    assert rows(
        archive.fetch(
            archive.index().orderBy(["frame", "offset"], ascending=False).limit(1)
        ),
        "page_id",
    ) == to_multiset((199,))


def test_deduplicates_payloads_of_at_least_100_bytes_keeping_lowest_page_id(
    spark, tmp_path
):
    table(spark, SCHEMA, *PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(archived_pages(spark, tmp_path)) == to_multiset(
        *[
            (
                n,
                len((html or "").encode()),
                sha256(html or ""),
                *(("revisit", 11) if 11 < n <= 40 else ("response", None)),
            )
            for n, _, html in PAGES
        ]
    )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    edge_cases = [
        (None, "a", "x" * 100),
        (7, "b", "x" * 100),
        (7, "b", "x" * 100),
        (8, "c\r\nWARC-Type: d", ""),
    ]
    pages_df = table(
        spark,
        f"{SCHEMA}, digest, first",
        *[(*page, "clash", "clash") for page in edge_cases],
    )
    assert rows(write_archive(pages_df).pages()) == to_multiset(
        *edge_cases[:3], (8, "c%0D%0AWARC-Type: d", "")
    )
    assert write_archive(table(spark, SCHEMA)).pages().isEmpty()


def test_revisit_records_match_pairwise_payload_comparison(either, tmp_path):
    rng = Random(4)
    payloads = [
        None,
        "",
        *(letter * count for letter in "xé" for count in (49, 50, 99, 100, 101)),
    ]
    pages = [
        (n, "http://host.example/", rng.choice(payloads))
        for n in rng.sample(range(-500, 500), 120)
    ]
    table(either, SCHEMA, *pages).write.parquet(str(tmp_path / "pages.parquet"))

    def get_expected_record(page_id, html):
        min_page_id = min(n for n, _, other_html in pages if (other_html or "") == html)
        is_revisit = len(html.encode()) >= 100 and min_page_id < page_id
        return (
            (page_id, "revisit", min_page_id)
            if is_revisit
            else (page_id, "response", None)
        )

    actual = rows(
        archived_pages(either, tmp_path), "page_id", "record_type", "refers_to"
    )
    assert actual == to_multiset(
        *(get_expected_record(page_id, html or "") for page_id, _, html in pages)
    )
