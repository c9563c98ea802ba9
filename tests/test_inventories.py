"""Test discovery, splitting, schema inference and publishing of inventory files."""

import csv
import io
import math
import os
import random
import re
from collections import defaultdict

import pytest
from pyarrow import fs

from curarium import (
    latest_version,
    read_object_listing,
    read_object_summary,
    read_typed_inventory,
)
from curarium.plans.loading import load_typed_inventories, publish_bucket_inventories
from curarium.sources import csv_files, discovery, multipart, text_files
from curarium.sources.inventories import (
    LISTINGS,
    find_inventories,
    read_inventory_lines,
)
from curarium.streaming.feeds import LISTING
from tests.support import at, to_multiset, read_rows, rows, write_table
from tests.test_sources import CSV_EDGE_CASE_TEXTS, write_file

SINGLE_ROW_CSV = "object_key,stage\nk,raw\n"


def test_discovers_inventories_at_any_depth_with_small_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(discovery, "NAMES_PER_TASK", 4 * discovery.NAMES_PER_REQUEST)
    listings = [
        f"east/{'deep/' * depth}apptags/a-listing.csv" for depth in (0, 1, 2, 12)
    ]
    listings += [f"west/run {n}/_x/apptags/old/.b-listing.csv" for n in range(30)]
    summaries = [
        "east/core/apptags/summary/notes.txt",
        "west/a/b/apptags/summary/2024/c-summary.csv",
    ]
    ignored_files = [
        "apptags/top-listing.csv",
        "east/myapptags/d-listing.csv",
        "east/summary/e-summary.csv",
    ]
    for name in listings + summaries + ignored_files:
        write_file(tmp_path / name, SINGLE_ROW_CSV)
    # Discovery would hang if it opened this FIFO, which has no writer, or followed the symlink cycle.
    os.mkfifo(tmp_path / "west/run 3/reads.bam")
    (tmp_path / "east/deep/up").symlink_to(tmp_path / "east")
    assert rows(read_object_listing(spark, str(tmp_path)), "file_path") == to_multiset(
        *zip(listings, strict=True)
    )
    assert rows(
        read_object_summary(spark, str(tmp_path), "east"), "file_path"
    ) == to_multiset((summaries[0],))


def test_depth_limit_and_standard_prefix_avoid_listing_data_folders(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "root"
    log_path = tmp_path / "listed"
    original_list_folder = discovery._list_folder

    def list_folder_with_logging(filesystem, root, folder):
        with open(log_path, "a") as file:
            print(folder, file=file)
        # Wrap in a SubTreeFileSystem so folders are listed the same way as on a remote store.
        return original_list_folder(fs.SubTreeFileSystem(root, filesystem), "", folder)

    monkeypatch.setattr(discovery, "_list_folder", list_folder_with_logging)
    for name in (
        "core/apptags/east-a",
        "data/run/apptags/east-a",
        "data/run/apptags/east-b",
        "data/run/reads",
    ):
        write_file(root / f"east/{name}-listing.csv", SINGLE_ROW_CSV)
    assert find_inventories(spark, str(root), LISTINGS, depth=1).isEmpty()
    assert log_path.read_text().split() == ["east/apptags"]
    (shallowest_match,) = read_object_listing(spark, str(root), "east", "a").collect()
    assert shallowest_match.file_path == "east/core/apptags/east-a-listing.csv"
    assert "east/data" not in log_path.read_text().split()
    assert read_object_listing(spark, str(root), "east", "b").count() == 1
    write_file(root / "east/other/apptags/east-a-listing.csv", SINGLE_ROW_CSV)
    with pytest.raises(ValueError, match="name both"):
        read_object_listing(spark, str(root), "east", "a")


@pytest.mark.parametrize("piece_bytes", [3, 40])
def test_split_reads_match_whole_file_parsing_for_malformed_csv(
    spark, tmp_path, monkeypatch, piece_bytes
):
    # The files are synthetic and deliberately malformed.
    monkeypatch.setattr(csv_files, "PIECE_BYTES", piece_bytes)
    rng, expected = random.Random(piece_bytes), []
    fragments = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é\U0001f9ec",
        "\ufeff",
        "long " * 20,
    ]
    for name in (f"b/apptags/{n}-listing.csv" for n in range(120)):
        text = "".join(rng.choices(fragments, k=rng.randrange(90)))
        write_file(tmp_path / name, text)
        lines = list(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        )
        expected += [
            (name, tuple(lines[0]), tuple(line) if index else None)
            for index, line in enumerate(lines)
        ]
    actual = read_inventory_lines(spark, str(tmp_path), LISTINGS).collect()
    assert to_multiset(
        *[
            (name, tuple(header), fields and tuple(fields))
            for name, header, fields in actual
        ]
    ) == to_multiset(*expected)


def test_schema_merge_keeps_all_columns_and_widens_types_per_bucket_and_kind(
    spark, tmp_path
):
    files = {
        "east/apptags/a-listing.csv": "key,size,ok,code,,size\nk1,+10,T,007,x,no\nk2,-3,false,8\n\nk3\n",
        "east/x/y/apptags/b-listing.csv": 'code,size,Size,file_path,a.`b\r\n"1e3",.5,NA,1.,\r\n 9,2E1,,1e999,,surplus',
        "east/apptags/c-listing.csv": "only_here\n",
        "east/apptags/summary/d-listing.csv": "n\n999999999999999999\n1\n",
        "Île 1/apptags/summary/e.csv": "n,t\n1000000000000000000,T\n1,1\n",
        "west/apptags/f-listing.csv": "",
    }
    for name, text in files.items():
        write_file(tmp_path / "root" / name, text)
    os.mkfifo(tmp_path / "root/east/apptags/errors.csv")
    report = load_typed_inventories(
        spark, str(tmp_path / "root"), str(tmp_path / "out")
    )
    path_a, path_b, path_c, path_d, path_e, _ = files
    assert rows(report.drop("bucket_name", "file_kind")) == to_multiset(
        (path_a, "key", "string", "string", 3, None),
        (path_a, "size", "bigint", "double", 2, 7.0),
        (path_a, "ok", "boolean", "boolean", 2, None),
        (path_a, "code", "bigint", "string", 2, 15.0),
        (path_b, "code", "string", "string", 2, None),
        (path_b, "size", "double", "double", 2, 20.5),
        (path_b, "Size", "boolean", "boolean", 0, None),
        (path_b, "file_path", "string", "string", 2, None),
        (path_b, "a.`b", "boolean", "boolean", 0, None),
        (path_c, "only_here", "boolean", "boolean", 0, None),
        (path_d, "n", "bigint", "bigint", 2, 1e18),
        (path_e, "n", "double", "double", 2, 1e18),
        (path_e, "t", "string", "string", 2, None),
    )
    version = latest_version(spark, str(tmp_path / "out"))
    listing = read_typed_inventory(version, "east")
    assert listing.columns == [
        "code",
        "key",
        "only_here",
        "size",
        "Size_",
        "ok",
        "file_path",
        "a.`b",
        "file_path_",
    ]
    assert rows(
        listing, "code", "size", "ok", "file_path", "file_path_"
    ) == to_multiset(
        ("007", 10.0, True, None, path_a),
        ("8", -3.0, False, None, path_a),
        (None, None, None, None, path_a),
        ("1e3", 0.5, None, "1.", path_b),
        (" 9", 20.0, None, "1e999", path_b),
    )
    assert rows(read_typed_inventory(version, "east", "summary"), "n") == to_multiset(
        (999_999_999_999_999_999,), (1,)
    )
    assert read_typed_inventory(version, "Île 1", "summary").dtypes[:2] == [
        ("n", "double"),
        ("t", "string"),
    ]


def test_inferred_types_of_sample_inventories_match_reference(
    shuffling, sample_dir, tmp_path
):
    def infer_type(values):
        patterns = {
            "boolean": "T|F|TRUE|FALSE|[Tt]rue|[Ff]alse",
            "bigint": r"[+-]?\d{1,18}",
        }
        patterns |= {
            "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
            "string": "(?s).*",
        }
        return next(
            name
            for name, pattern in patterns.items()
            if all(re.fullmatch(pattern, v, re.A) for v in values)
        )

    file_columns = {}
    merged_columns = defaultdict(list)
    for path, text in (
        file.values() for file in read_rows(sample_dir, "inventory_files")
    ):
        write_file(tmp_path / path, text)
        kind = (
            "summary"
            if "/apptags/summary/" in path
            else re.search(r"/apptags/.*-listing\.csv$", path) and "listing"
        )
        reader = csv.DictReader(io.StringIO(text if kind else "", newline=""))
        lines = list(reader)
        for name in reader.fieldnames or ():
            column_key = (name, path.split("/")[0], kind)
            file_columns[path, *column_key] = [
                line[name] for line in lines if line[name] not in (None, "", "NA")
            ]
            merged_columns[column_key] += file_columns[path, *column_key]
    expected = []
    for key, values in file_columns.items():
        total = (
            math.fsum(map(float, values))
            if infer_type(values) in ("bigint", "double")
            else None
        )
        expected.append(
            (
                *key,
                infer_type(values),
                infer_type(merged_columns[key[1:]]),
                len(values),
                total,
            )
        )
    assert expected
    assert rows(load_typed_inventories(shuffling, str(tmp_path))) == to_multiset(
        *expected
    )


@pytest.mark.parametrize(
    "staging", [multipart.SharedFile, multipart.StagedMultipartUpload]
)
def test_published_files_round_trip_and_overwrite_previous_output(
    spark, tmp_path, monkeypatch, staging
):
    monkeypatch.setattr(text_files, "PART_BYTES", 2000)
    monkeypatch.setattr(multipart, "SharedFile", staging)

    def make_listing_row(line_id, bucket, key, hour=0, **fields):
        return {
            "line_id": line_id,
            "listed_at": at(hour),
            "bucket_name": bucket,
            "object_key": key,
            **fields,
        }

    keys = [f"big/{n}{text}" for n, text in enumerate(CSV_EDGE_CASE_TEXTS * 3)]
    feed = [
        make_listing_row(
            n, "east", key, size_bytes=n - 1, stage="raw", molecular_id=f"M{n % 4}"
        )
        for n, key in enumerate(keys)
    ]
    feed += [
        make_listing_row(100, "east", "top", 5, stage="NA", workflow_id='a "b"'),
        make_listing_row(101, "east", "top", 1, stage="late"),
    ]
    feed += [
        make_listing_row(102, "east", "é/x", size_bytes=7, stage=""),
        make_listing_row(103, "../up", "k"),
        make_listing_row(104, "east", "NA"),
    ]
    store = tmp_path / "store"
    out_dir = str(tmp_path / "out")
    write_file(
        store / "east/core/apptags/east-big-listing.csv",
        "object_key\nfrom an earlier run\n",
    )
    write_file(store / "north/apptags/north-a-listing.csv", SINGLE_ROW_CSV)
    write_table(tmp_path / "object_listing.parquet", LISTING.schema, feed * 2)
    published_df = publish_bucket_inventories(
        spark, tmp_path, out_dir, store_root=str(store)
    )

    total_bytes = sum(range(-1, len(keys) - 1))
    assert rows(
        published_df,
        "object_key",
        "size_bytes",
        "n_objects",
        "total_bytes",
        "n_datasets",
    ) == to_multiset(
        *[(key, n - 1, len(keys), total_bytes, 4) for n, key in enumerate(keys)],
        ("top", None, 2, 7, 0),
        ("é/x", 7, 2, 7, 0),
    )
    assert (store / "east/core/apptags/east-misc-listing.csv").read_text() == (
        'object_key,size_bytes,molecular_id,stage,assay_type,workflow_id\ntop,,,,,"a ""b"""\né/x,7,,,,\n'
    )
    assert sum(path.is_file() for path in store.rglob("*")) == 5
    assert not list((tmp_path / "store.incoming").iterdir())
    assert rows(
        read_object_summary(spark, str(store), "east", "misc").drop("file_path")
    ) == to_multiset((None, 2, 7, 0))
    version = latest_version(spark, out_dir)
    assert rows(version.read("left_out")) == to_multiset(
        ("../up", "k", "unsafe_bucket_name"), ("east", "NA", "blank_key")
    )
    assert version.read("published_files").filter("part_count > 1").count() == 1
