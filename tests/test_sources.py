import csv
import io
import os
import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from curarium import (
    latest_version,
    read_definitions,
    read_dictionary,
    read_object_listing,
    read_object_summary,
    read_records,
)
from curarium.model import GROUP
from curarium.operators.inventories import parse_csv_files, summary_drift
from curarium.operators.vocabulary import DEFINITION_COLUMNS
from curarium.plans.loading import (
    audit_listing_tags,
    load_record_export,
    read_object_listings,
)
from curarium.runtime.filesystem import create_once
from curarium.runtime.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    use_local_folder,
)
from curarium.sources import change_log
from curarium.sources.change_log import ChangeLog, LoggedTable
from curarium.sources.versions import ConflictError, new_version, publish
from tests.support import to_multiset, get_physical_plan, rows, table

# Synthetic field values that cover CSV parsing edge cases.
CSV_EDGE_CASE_TEXTS = (
    "007",
    "0.50",
    "NA",
    " padded ",
    "\ttabbed\t",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\n",
    "\r",
    "#comment",
    "nul\0byte",
    "\ufeffmark",
    "e\u0301\u2028\x85\U0001f9ec",
    "long " * 9000,
)


def to_csv_text(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_export_is_loaded_unchanged_and_partitioned_by_group(spark, tmp_path):
    groups = ["lab_elm", "007", "Île/1", "__HIVE_DEFAULT_PARTITION__", "x" * 300, None]
    records = [
        (f"M{n}", groups[n % len(groups)], text, text)
        for n, text in enumerate(CSV_EDGE_CASE_TEXTS * 2)
    ]
    header = ("molecular_id", GROUP, "note", "last")
    midpoint = len(CSV_EDGE_CASE_TEXTS)
    write_file(
        tmp_path / "export" / "first.csv", to_csv_text([header, *records[:midpoint]])
    )
    write_file(
        tmp_path / "export" / "second.csv", to_csv_text([header, *records[midpoint:]])
    )

    out_dir = str(tmp_path / "out [1]")
    assert rows(
        load_record_export(spark, str(tmp_path / "export"), out_dir)
    ) == to_multiset(*records)
    assert len(
        list(tmp_path.glob("out*/v*/registry_records.parquet/group_folder=*"))
    ) == len(groups)

    path = f"{latest_version(spark, out_dir).path}/registry_records.parquet"
    filtered = read_records(
        spark,
        path,
        groups=["007"],
        keys=table(spark, "molecular_id", ("M1",), ("M2",)),
        fields=["note"],
    )
    assert rows(filtered) == to_multiset(records[1][:3])
    assert "PartitionFilters: [isnotnull(group_folder" in get_physical_plan(filtered)


def test_export_with_crlf_and_lf_files_is_read_unchanged(spark, tmp_path):
    records = [(text, text) for text in CSV_EDGE_CASE_TEXTS] + [("last is empty", None)]
    write_file(
        tmp_path / "export.csv" / "windows.csv",
        to_csv_text([("molecular_id", GROUP), *records], "\r\n"),
    )
    write_file(
        tmp_path / "export.csv" / "unix.csv",
        to_csv_text([("molecular_id", GROUP), *records]),
    )
    assert rows(read_records(spark, str(tmp_path / "export.csv"))) == to_multiset(
        *records, *records
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_definitions_preserves_embedded_line_breaks(spark, tmp_path, line_end):
    records = [
        (text,) * len(DEFINITION_COLUMNS)
        for text in CSV_EDGE_CASE_TEXTS
        if text != "NA"
    ]
    write_file(
        tmp_path / "vocabulary.csv",
        to_csv_text([DEFINITION_COLUMNS, *records], line_end),
    )
    assert rows(
        read_definitions(spark, str(tmp_path / "vocabulary.csv"))
    ) == to_multiset(*records)


def test_malformed_field_parses_identically_across_line_endings_and_headers_must_match(
    spark, tmp_path
):
    for name, line_end in (("unix", "\n"), ("windows", "\r\n")):
        write_file(
            tmp_path / "all 100%.csv" / f"{name} é.csv",
            f'molecular_id,{GROUP}{line_end}M1,"5" disk{line_end}',
        )
    assert rows(read_records(spark, str(tmp_path / "all 100%.csv"))) == to_multiset(
        *[("M1", "5 disk")] * 2
    )
    write_file(
        tmp_path / "all 100%.csv" / "swapped.csv", f"{GROUP},molecular_id\ng,M2\n"
    )
    with pytest.raises(Exception, match="CSV headers"):
        read_records(spark, str(tmp_path / "all 100%.csv")).collect()


def test_rejects_export_without_access_group_column(spark, tmp_path):
    write_file(tmp_path / "export.csv", "molecular_id,note\nM1,x\n")
    with pytest.raises(ValueError, match=f"lacks required columns: {GROUP}"):
        load_record_export(spark, str(tmp_path / "export.csv"))


def test_read_dictionary_parses_csv_and_validates_required_columns(spark, tmp_path):
    write_file(
        tmp_path / "good.csv",
        "form_name,field_name,field_annotation,field_order\ncore,sex,,10\n",
    )
    write_file(tmp_path / "bad.csv", "field_name\nsex\n")
    assert rows(read_dictionary(spark, str(tmp_path / "good.csv"))) == to_multiset(
        ("sex", "core", None, 10)
    )
    with pytest.raises(ValueError, match="form_name, field_annotation"):
        read_dictionary(spark, str(tmp_path / "bad.csv"))


def test_small_and_large_files_with_different_headers_are_unioned_by_name(
    spark, monkeypatch
):
    monkeypatch.setattr("curarium.operators.inventories.LARGE_FILE_BYTES", 1000)
    rng = random.Random(8)
    files, expected = [], []
    for file_index in range(40):
        header = rng.sample(["a", "b", "c", "ignored"], rng.randint(1, 4))
        records = [
            rng.choices([*CSV_EDGE_CASE_TEXTS, ""], k=rng.randint(0, 5))
            for _ in range(rng.randint(0, 8))
        ]
        line_end = rng.choice(["\n", "\r\n"])
        text = to_csv_text([header, *records], line_end)
        files.append(
            (str(file_index), text.removesuffix(line_end) if file_index % 2 else text)
        )
        for row in (
            dict(zip(header, record, strict=False)) for record in records if record
        ):
            expected.append(
                (
                    str(file_index),
                    *[
                        None if row.get(name) in ("", "NA") else row.get(name)
                        for name in "abc"
                    ],
                )
            )
    files += [
        ("empty", ""),
        ("marked", '\ufeff"a"\n5" disk\n'),
        ("quotes", 'a\n"' + '""' * 50_000 + '"'),
    ]
    expected += [
        ("marked", '5" disk', None, None),
        ("quotes", '"' * 50_000, None, None),
    ]
    parsed = parse_csv_files(
        table(spark, "file_path, file_text", *files), "a string, b string, c string"
    )
    assert rows(parsed) == to_multiset(*expected)


INVENTORIES = {
    "east/apptags/east-a-listing.csv": 'object_key,size_bytes,stage\nk1,"10",raw\nk1,10,raw\nk2,1e3,NA\n',
    "east/apptags/summary/east-a-summary.csv": "n_objects,stage,total_bytes\r\n2,raw,20\r\n2,,\r\n",
    "west/apptags/west-b-listing.csv": "stage,object_key\nraw,k3\n",
    "west/apptags/summary/west-c-summary.csv": "stage,n_objects\nraw,0\nreport,4\n",
    "west/apptags/west-b-errors.csv": "object_key\nnot listed\n",
    "west/other/west-b-listing.csv": "object_key\nelsewhere\n",
}


def test_inventories_are_discovered_or_selected_by_bucket_and_prefix(spark, tmp_path):
    for name, text in INVENTORIES.items():
        write_file(tmp_path / "all buckets" / name, text)
    root = str(tmp_path / "all buckets")
    listing_rows = rows(read_object_listing(spark, root), "object_key", "size_bytes")
    assert listing_rows == to_multiset(
        ("k1", 10), ("k1", 10), ("k2", None), ("k3", None)
    )
    assert rows(
        read_object_listing(spark, root, "west", "b"), "file_path"
    ) == to_multiset(("west/apptags/west-b-listing.csv",))
    assert read_object_summary(spark, root).count() == 4
    assert rows(
        read_object_summary(spark, root, "east", "a"), "stage", "total_bytes"
    ) == to_multiset(("raw", 20), (None, None))


def test_discovery_includes_hidden_files_and_opens_only_inventories(spark, tmp_path):
    names = [
        "east/apptags/_a-listing.csv",
        "east/apptags/.b-listing.csv",
        "_west/apptags/.old/é [1]%-listing.csv",
    ]
    for name in [*names, "east/archive/apptags/deep-listing.csv"]:
        write_file(tmp_path / name, "object_key\nk\n")
    # Discovery must skip both: a symlink loop cannot be listed, and opening a FIFO with no writer blocks forever.
    (tmp_path / "north/data").mkdir(parents=True)
    (tmp_path / "north/data/loop-listing.csv").symlink_to("loop-listing.csv")
    os.mkfifo(tmp_path / "east/apptags/reads.bam")
    assert rows(
        read_object_listing(spark, str(tmp_path), depth=1), "file_path"
    ) == to_multiset(*[(name,) for name in names])
    assert read_object_listing(spark, str(tmp_path)).count() == 4
    assert read_object_listing(spark, str(tmp_path), "east", depth=2).count() == 3
    for missing_location in (["south"], ["east", "z"]):
        with pytest.raises(FileNotFoundError, match="there is no"):
            read_object_listing(spark, str(tmp_path), *missing_location)


@pytest.mark.parametrize("repeats", [1, 1000])
def test_listing_with_unescaped_quote_parses_identically_at_any_file_size(
    spark, tmp_path, repeats
):
    records = [
        (size_bytes, f"key{text}")
        for size_bytes, text in enumerate(CSV_EDGE_CASE_TEXTS[:-1])
    ]
    body = '99,5" disk\r\n' + to_csv_text(records, "\r\n")
    write_file(
        tmp_path / "east/apptags/big-listing.csv",
        f"\ufeff\nsize_bytes,object_key\r\n{body * repeats}"[:-2],
    )
    expected = to_multiset(*[*records, (99, '5" disk')] * repeats)
    assert (
        rows(read_object_listing(spark, str(tmp_path)), "size_bytes", "object_key")
        == expected
    )


def test_unknown_tag_columns_are_preserved_and_audited(spark, tmp_path):
    files = {
        "east/apptags/a-listing.csv": (
            "object_key,molecular_id,sex,,Lane,sex\nk1,M1,male,x,1,no\nk2,M1,female\nk3,NA,male\n"
        ),
        "east/apptags/b-listing.csv": "sex,lane\n",
        "west/apptags/c-listing.csv": "",
    }
    for name, text in files.items():
        write_file(tmp_path / "root" / name, text)
    write_file(
        tmp_path / "registry_records.csv", f"molecular_id,{GROUP},sex\nM1,elm,male\n"
    )
    root = str(tmp_path / "root")
    out_dir = str(tmp_path / "out")
    assert rows(audit_listing_tags(spark, root, tmp_path, out_dir)) == to_multiset(
        ("east", "molecular_id", 1, 3, 2, 1, 2),
        ("east", "sex", 2, 3, 3, 2, 1),
        ("east", "Lane", 1, 3, 1, 1, None),
        ("east", "lane", 1, 0, 0, 0, None),
    )
    listed_objects = latest_version(spark, out_dir).read("listed_objects")
    assert listed_objects.filter("object_key = 'k1'").first().tags == {
        "molecular_id": "M1",
        "sex": "male",
        "Lane": "1",
    }
    listings = read_object_listings(spark, root, other_columns=True)
    assert listings.filter("object_key = 'k2'").first().other_columns == {
        "sex": "female",
        "Lane": None,
    }


def test_reports_mismatches_for_incorrect_missing_and_orphaned_summaries(spark):
    assert rows(
        summary_drift(table(spark, "file_path, file_text", *INVENTORIES.items()))
    ) == to_multiset(
        ("east", "east-a", None, 1, 0, 2, None),
        ("west", "west-b", "raw", 1, 0, None, None),
        ("west", "west-c", "report", 0, 0, 4, None),
    )


def test_interrupted_job_leaves_latest_version_unchanged(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    assert latest_version(spark, out_dir) is None
    publish(table(spark, "state", ("old",)), out_dir, "result")
    with pytest.raises(InterruptedError), new_version(spark, out_dir) as version:
        version.write("result", table(spark, "state", ("unfinished",)))
        raise InterruptedError
    assert rows(latest_version(spark, out_dir).read("result")) == to_multiset(("old",))
    publish(table(spark, "state", ("new",)), out_dir, "result")
    assert rows(latest_version(spark, out_dir).read("result")) == to_multiset(("new",))


def test_only_first_concurrent_commit_is_published(spark, tmp_path):
    write_file(tmp_path / "v000007-0a1b" / "_COMMITTED", "")
    with pytest.raises(ConflictError, match="version 8"), new_version(
        spark, str(tmp_path)
    ) as version:
        version.write("result", table(spark, "state", ("slow",)))
        publish(table(spark, "state", ("quick",)), str(tmp_path), "result")
    assert rows(latest_version(spark, str(tmp_path)).read("result")) == to_multiset(
        ("quick",)
    )


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    with ThreadPoolExecutor(12) as pool:
        for path in (tmp_path / f"claim {n}" for n in range(5)):
            created = list(
                pool.map(partial(create_once, spark, str(path)), map(str, range(12)))
            )
            assert (created.count(True), path.read_text()) == (
                1,
                str(created.index(True)),
            )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(table(spark, "a", ("x",))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_table():
        (uri,) = materialize(table(spark, "a", ("x",))).inputFiles()
        return Path(urlparse(uri).path)

    unscoped_path = write_scratch_table()
    with scratch_scope(spark):
        scoped_path = write_scratch_table()
        assert scoped_path.exists()
    assert (unscoped_path.exists(), scoped_path.exists()) == (True, False)


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=r"set spark\.checkpoint\.dir"):
        new_scratch_path(cluster_session)


def test_local_mode_without_checkpoint_dir_falls_back_to_warehouse_or_configured_dir(
    monkeypatch,
):
    monkeypatch.setattr("curarium.runtime.scratch.make_session_folder", Mock())
    monkeypatch.setattr("curarium.runtime.scratch._local_folder", None)
    session = Mock(conf={"spark.sql.warehouse.dir": "warehouse"})
    session.sparkContext = Mock(
        master="local[2]", **{"getCheckpointDir.return_value": None}
    )
    assert new_scratch_path(session).startswith("warehouse/")
    use_local_folder("named")
    assert new_scratch_path(session).startswith("named/")


def test_change_log_compacts_without_losing_or_duplicating_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "COMPACTION_WIDTH", 2)
    totals = LoggedTable(
        "totals",
        "key string, n bigint",
        lambda changes: changes.groupBy("key").sum().toDF("key", "n"),
    )
    log = ChangeLog(spark, str(tmp_path), [totals])
    assert log.read(totals).isEmpty()
    for exponent in range(5):
        with log.step(log.next_step()) as step:
            step.write("totals", table(spark, totals.schema, ("k", 10**exponent)))
    with pytest.raises(InterruptedError), log.step(5) as step:
        step.write("totals", table(spark, totals.schema, ("k", 7)))
        raise InterruptedError
    assert (log.next_step(), rows(log.read(totals))) == (5, to_multiset(("k", 11111)))
    assert rows(log.changes(totals)) == to_multiset(("k", 1111), ("k", 10000))
    replaced_folders = log.replaced_folders()
    active_files = log.changes(totals).inputFiles()
    assert (
        sum(
            len(list(Path(urlparse(folder).path).glob("to-*")))
            for folder in replaced_folders
        )
        == 6
    )
    assert not any(
        urlparse(folder).path in file
        for folder in replaced_folders
        for file in active_files
    )

    listing_spy = Mock(wraps=change_log.committed_folders)
    monkeypatch.setattr(change_log, "committed_folders", listing_spy)
    log.read(totals)
    assert not any(
        folder.endswith(call.args[1])
        for folder in replaced_folders
        for call in listing_spy.call_args_list
    )
