import re
from pathlib import Path

import pyarrow.compute as pc
import pytest

from curarium import RecordStore, latest_version, plans, read_records, upsert_records
from curarium.model import GROUP
from curarium.operators import identifiers
from curarium.plans.identifiers import allocate_ids
from curarium.plans.store import (
    allocate_stored_ids,
    copy_stored_annotations,
    upsert_stored_uploads,
    versioned_record_store,
)
from curarium.sources import bucketed
from curarium.sources.registry import load_registry
from curarium.streaming.feeds import ID_REQUESTS, MANIFEST, UPLOADS
from tests.support import (
    RECORD_KEY,
    assert_same_table,
    at,
    to_multiset,
    get_physical_plan,
    rows,
    run_sql,
    table,
    write_table,
)

RECORD_SCHEMA = f"{RECORD_KEY}, tissue"


def make_records(spark, count, step=1, tissue="sha2(string(id), 256)"):
    return spark.range(0, count, step).selectExpr(
        "'M' || id AS molecular_id", f"'g' AS {GROUP}", f"{tissue} AS tissue"
    )


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows read by its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def has_registry_shuffle(node, below_exchange=False):
    if node.nodeName().startswith("Scan parquet") and "curarium_" in node.nodeName():
        return below_exchange
    children = map(node.children().apply, range(node.children().size()))
    return any(
        has_registry_shuffle(child, below_exchange or "Exchange" in node.nodeName())
        for child in children
    )


@pytest.fixture
def static(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_all_versions_stay_readable_after_upserts_failed_commit_and_compaction(
    spark, tmp_path
):
    root = str(tmp_path / "lab's store [1]")
    store = RecordStore.create(
        root,
        table(
            spark, RECORD_SCHEMA, ("M1", "g", ""), ("M2", "g", "NA"), ("", "h", "skin")
        ),
    )
    patch = table(
        spark, "molecular_id, tissue", ("M1", "blood"), ("M2", None), ("it's é", None)
    )
    assert store.upsert(patch, "sheet 1") == store.upsert(patch, "sheet 1") == 1

    def write_then_fail(base, version):
        version.write("notes", patch)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.commit(write_then_fail)
    assert (
        store.compact(buckets=2),
        store.upsert(patch, nulls_overwrite=True),
        store.upsert(patch),
    ) == (2, 3, 4)

    reopened = RecordStore(spark, root)
    common_rows = [("", "h", "skin"), ("M1", "g", "blood"), ("it's é", None, None)]
    assert rows(reopened.read(0)) == to_multiset(
        ("M1", "g", None), ("M2", "g", "NA"), common_rows[0]
    )
    assert (
        rows(reopened.read(1))
        == rows(reopened.read(2))
        == to_multiset(*common_rows, ("M2", "g", "NA"))
    )
    assert rows(load_registry(spark, root)) == to_multiset(
        *common_rows, ("M2", "g", None)
    )
    fetched = reopened.fetch(["M1", "it's é", "M9", None], ["tissue"])
    assert rows(fetched) == to_multiset(("M1", "blood", 1), ("it's é", None, 1))
    assert rows(reopened.history(["M2"], ["tissue"])) == to_multiset(
        ("M2", "NA", 0), ("M2", None, 3)
    )
    with pytest.raises(FileNotFoundError, match="no version 5"):
        reopened.read(5)
    with pytest.raises(ValueError, match="each record once"):
        reopened.upsert(patch.union(patch))


def test_point_lookups_prune_row_groups_and_upserts_write_only_changed_rows(
    static, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROW_GROUP_BYTES", 16 * 1024)
    records = make_records(static, 100_000)
    store = RecordStore.create(str(tmp_path), records)
    for ids in (["M7", "M54321"], [f"M{n}" for n in range(0, 100_000, 3331)]):
        fetched = store.fetch(ids).drop("_record_version")
        assert len(ids) <= count_scanned_rows(fetched) <= 400 * len(ids)
        assert rows(fetched) == rows(records.filter(records.molecular_id.isin(ids)))
    assert (
        count_scanned_rows(
            read_records(
                static, f"{store.version(0).path}/records.parquet", keys=["M7"]
            )
        )
        <= 400
    )
    store.upsert(
        table(static, "molecular_id, tissue", ("M7", "blood"), ("new", "skin"))
    )
    assert store.version(1).read("records").count() == 2


def test_patches_too_large_to_broadcast_never_shuffle_the_registry(
    static, tmp_path, monkeypatch
):
    expected = make_records(static, 20_000)
    written_dfs = []
    original_write = bucketed.BucketLayout.write
    store = RecordStore.create(str(tmp_path), expected, buckets=4)

    def spy_write(layout, changed_df, *args, **kwargs):
        written_dfs.append(changed_df)
        original_write(layout, changed_df, *args, **kwargs)

    monkeypatch.setattr(bucketed.BucketLayout, "write", spy_write)
    for step in (3, 5):
        patch = make_records(
            static, 30_000, step, f"IF(id % 2 = 0, 'step {step}', NULL)"
        )
        store.upsert(patch)
        expected = upsert_records(expected, patch)
    assert rows(store.read()) == rows(expected)
    assert "Exchange" not in get_physical_plan(store.read())
    for changed_df in written_dfs:
        assert re.search("curarium_.*Bucketed: true", get_physical_plan(changed_df))
        assert not has_registry_shuffle(changed_df._jdf.queryExecution().executedPlan())


def test_conflicting_commit_is_retried_on_latest_version(spark, tmp_path):
    store = RecordStore.create(
        str(tmp_path), table(spark, RECORD_SCHEMA, ("M1", "g", "a"))
    )
    base_versions = []

    def append_suffix(base, version):
        if not base_versions:
            RecordStore(spark, str(tmp_path)).upsert(
                table(spark, RECORD_SCHEMA, ("M1", "moved", "ab"))
            )
        base_versions.append(base)
        return store.fetch(["M1"], version=base).selectExpr(
            "molecular_id", "tissue || 'c' AS tissue"
        )

    assert (store.commit(append_suffix), base_versions) == (2, [0, 1])
    assert rows(store.read()) == to_multiset(("M1", "moved", "abc"))


@pytest.mark.parametrize("job", [allocate_ids, allocate_stored_ids])
def test_concurrent_allocations_issue_unique_ids(spark, tmp_path, monkeypatch, job):
    out_dir = str(tmp_path / "out")
    original_allocate = identifiers.allocate_ids
    for name, request_ids in (("slow", [1, 2, 5]), ("quick", [5, 6])):
        table(spark, RECORD_KEY, ("M00000004", "g")).write.parquet(
            f"{tmp_path}/{name}/registry_records.parquet"
        )
        requests = [
            {"request_id": request_id, GROUP: "g"} for request_id in request_ids
        ]
        write_table(
            tmp_path / name / "id_requests.parquet", ID_REQUESTS.schema, requests
        )

    def allocate_with_concurrent_commit(*args):
        monkeypatch.setattr(identifiers, "allocate_ids", original_allocate)
        allocations = original_allocate(*args)
        job(spark, tmp_path / "quick", out_dir)
        return allocations

    monkeypatch.setattr(identifiers, "allocate_ids", allocate_with_concurrent_commit)
    allocations = rows(
        job(spark, tmp_path / "slow", out_dir), "request_id", "molecular_id"
    )
    assert allocations == to_multiset(
        (5, "M00000005"), (6, "M00000006"), (1, "M00000007"), (2, "M00000008")
    )
    registry = load_registry(spark, [latest_version(spark, out_dir).path, out_dir])
    assert rows(registry) == to_multiset(*[(f"M0000000{n}", "g") for n in range(4, 9)])


def test_rerun_commits_only_new_months_and_rejects_late_rows(spark, tmp_path):
    def run_job(*uploads):
        columns = ("upload_row_id", "submitted_at", "molecular_id", "tissue")
        upload_rows = [
            dict(zip(columns, (n, at(24 * day), *values), strict=True))
            for n, (day, *values) in enumerate(uploads)
        ]
        write_table(tmp_path / "upload_rows.parquet", UPLOADS.schema, upload_rows)
        return rows(
            versioned_record_store(
                spark, tmp_path, str(tmp_path / "store"), fields=["tissue"]
            )
        )

    table(spark, RECORD_SCHEMA, ("M1", "g", "skin")).write.parquet(
        f"{tmp_path}/registry_records.parquet"
    )
    transfers = enumerate(
        [(30.99, "M1"), (31, "M1"), (31, "M2"), (200, "M1"), (200, None)]
    )
    manifest = [
        {"transfer_id": n, "queued_at": at(24 * day), "molecular_id": key}
        for n, (day, key) in transfers
    ]
    write_table(tmp_path / "transfer_manifest.parquet", MANIFEST.schema, manifest * 2)
    january_uploads = [(30.99, "M1", "blood"), (2, "M1", "earlier")]
    run_job(*january_uploads)
    assert run_job(
        *january_uploads, (70, "NA", "ignored"), (100, "M1", "blood"), (100, "M2", None)
    ) == to_multiset(
        (0, "M1", 0, 0, "skin", "tissue"),
        (1, "M1", 1, 1, "blood", ""),
        (2, "M2", 1, None, None, None),
        (3, "M1", 3, 1, "blood", ""),
        (4, None, 3, None, None, None),
    )
    with pytest.raises(ValueError, match="2025-01 was committed with 2 uploaded rows"):
        run_job(*january_uploads, (3, "M1", "late"))
    with pytest.raises(ValueError, match="2025-02 are older"):
        run_job((40, "M1", "late"))
    assert RecordStore(spark, str(tmp_path / "store")).latest() == 3


def test_store_id_allocation_and_annotation_copy_match_full_rewrite(
    spark, sample_dir, tmp_path
):
    allocation_sql = (
        Path(plans.__file__).parent / "identifiers/allocate_ids.sql"
    ).read_text()
    assert_same_table(
        allocate_stored_ids(spark, sample_dir).toArrow(),
        run_sql(sample_dir, allocation_sql),
    )
    stored = copy_stored_annotations(spark, sample_dir, f"{tmp_path}/store")
    assert rows(stored) == rows(
        plans.copies.replay_copy_requests(spark, sample_dir, f"{tmp_path}/plain")
    )
    rewritten = load_registry(spark, latest_version(spark, f"{tmp_path}/plain").path)
    assert rows(load_registry(spark, f"{tmp_path}/store")) == rows(
        rewritten.replace("", None, rewritten.columns[1:])
    )


def test_store_upload_upsert_matches_full_rewrite(shuffling, awkward_dir, tmp_path):
    rewritten = run_sql(
        awkward_dir,
        (Path(plans.__file__).parent / "uploads/upsert_uploads.sql").read_text(),
    )
    changed = upsert_stored_uploads(shuffling, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(changed, rewritten.filter(pc.field("row_status") != "unchanged"))
    store = RecordStore(shuffling, str(tmp_path))
    assert_same_table(store.read().toArrow(), rewritten.drop_columns("row_status"))
    assert (
        store.version(1).read("records").count()
        == changed.num_rows
        < rewritten.num_rows
    )


def test_null_overwrite_preserves_group_and_labelled_rerun_is_idempotent(
    spark, tmp_path
):
    def run_upsert(label):
        return rows(
            upsert_stored_uploads(
                spark, tmp_path, store.root, label=label, erasing=True
            )
        )

    store = RecordStore(spark, f"{tmp_path}/store")
    columns = ("upload_row_id", "submitted_at", "molecular_id", "tissue")
    registry = table(spark, RECORD_SCHEMA, ("M1", "g", "skin"), ("M2", "g", "skin"))
    registry.write.parquet(f"{tmp_path}/registry_records.parquet")
    uploads = [
        ("M1", "blood"),
        ("M1", "NA"),
        ("M2", "skin"),
        ("M3", "marrow"),
        ("", "nameless"),
    ]
    upload_rows = [
        dict(zip(columns, (n, at(n), *values), strict=True))
        for n, values in enumerate(uploads)
    ]
    write_table(tmp_path / "upload_rows.parquet", UPLOADS.schema, upload_rows * 2)
    expected_changes = to_multiset(
        ("M1", "g", None, "updated"), ("M3", None, "marrow", "inserted")
    )
    assert run_upsert("monday") == expected_changes
    assert rows(store.version(1).read("quarantine"), "tissue") == to_multiset(
        ("nameless",)
    )
    assert run_upsert(None) == to_multiset()
    store.upsert(table(spark, RECORD_SCHEMA, ("M1", "g", "corrected")))
    assert run_upsert("monday") == expected_changes
    assert rows(store.read()) == to_multiset(
        ("M1", "g", "corrected"), ("M2", "g", "skin"), ("M3", None, "marrow")
    )
