"""Streaming job tests. Each input batch is processed by a new job instance, so the tests also cover restarts."""

import hashlib
import random
import re
import shutil
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from curarium import ObjectStore, streaming
from curarium.model import GROUP
from curarium.plans.extracts import extract_records
from curarium.plans.identifiers import allocate_ids
from curarium.sources import change_log
from curarium.streaming.feeds import ID_REQUESTS, LISTING, MANIFEST, UPLOADS
from tests.support import RECORD_KEY, at, to_multiset, rows, table, write_table


class StreamHarness:
    """Manage the input feed and output directories of a streaming job under test."""

    def __init__(self, root):
        self.feed_dir = root / "feeds"
        self.out_dir = str(root / "out")
        self.files = 0

    def add(self, feed, *records):
        self.files += 1
        write_table(
            self.feed_dir / feed.name / f"{self.files}.parquet", feed.schema, records
        )

    def process(self, job):
        job.catch_up(str(self.feed_dir))
        return job


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamHarness(tmp_path)


def upload(row_id, hour, record_id, **fields):
    return {
        "upload_row_id": row_id,
        "batch_id": 1,
        "submitted_at": at(hour),
        "molecular_id": record_id,
        **fields,
    }


def order(transfer_id, source_key, dest_key, hour=0, **tags):
    locations = {
        "s3_bucket": "scratch",
        "s3_prefix": source_key,
        "s3_destination_bucket": "vault",
    }
    return {
        "transfer_id": transfer_id,
        "queued_at": at(hour),
        **locations,
        "s3_destination_prefix": dest_key,
        **tags,
    }


def make_listing_line(line_id, hour, key, **fields):
    return {
        "line_id": line_id,
        "listed_at": at(hour),
        "bucket_name": "vault",
        "object_key": key,
        **fields,
    }


def test_upsert_merges_late_and_duplicate_uploads_per_field(
    spark, arrivals, sample_dir
):
    records = table(
        spark,
        f"{RECORD_KEY}, sex, tissue, notes",
        ("M1", "g", "", "blood", "kept"),
        ("M2", "g", "", "", ""),
    )
    missing_id_row = upload(3, 5, "NA", sex="male")
    arrivals.add(UPLOADS, upload(1, 9, "M1", tissue="newer"), missing_id_row)
    arrivals.process(streaming.UpsertStream(spark, arrivals.out_dir, records))
    arrivals.add(
        UPLOADS,
        upload(4, 1, "M1", tissue="late", sex="female"),
        upload(5, 2, "M3", sex="NA"),
        missing_id_row,
    )
    job = arrivals.process(streaming.UpsertStream(spark, arrivals.out_dir))

    assert rows(job.registry()) == to_multiset(
        ("M1", "g", "female", "newer", "kept"),
        ("M2", "g", "", "", ""),
        ("M3", *[None] * 4),
    )
    assert rows(job.read()) == to_multiset(
        ("M1", "g", "female", "newer", at(9)), ("M3", None, None, None, at(2))
    )
    assert rows(job.quarantine(), "upload_row_id") == to_multiset((3,))
    extract = extract_records(spark, [arrivals.out_dir, sample_dir])
    assert rows(extract, "molecular_id", "tissue") == to_multiset(
        ("M1", "newer"), ("M2", None), ("M3", None)
    )


def test_alert_clears_when_record_moves_to_another_subject(spark, arrivals):
    def process_uploads(*upload_rows):
        arrivals.add(UPLOADS, *upload_rows)
        return rows(
            arrivals.process(
                streaming.SubjectAlertStream(spark, arrivals.out_dir)
            ).read()
        )

    misassigned = upload(2, 1, "M2", subject_id="S1", sex="male")
    first_batch = [
        upload(1, 1, "M1", subject_id="S1", sex="female"),
        misassigned,
        upload(3, 1, "M3", subject_id="S2", outcome="a"),
    ]
    assert process_uploads(*first_batch) == to_multiset(("S1", "sex", 2, 2))
    correction = upload(4, 2, "M2", subject_id="S2", outcome="b")
    stale = upload(5, 0, "M3", subject_id="S1", sex="x")
    assert process_uploads(correction, stale, misassigned) == to_multiset(
        ("S2", "outcome", 2, 2)
    )


def test_undefined_value_counts_are_idempotent_on_batch_replay(
    spark, arrivals, tmp_path
):
    definitions = table(
        spark,
        "annotation, value_type, annotation_value",
        *[("sex", "categorical", "male")] * 2,
    )
    typo = upload(1, 23, "M1", sex="mlae")
    arrivals.add(
        UPLOADS, typo, upload(2, 23, "M2", sex="male"), upload(3, 24, "M3", sex="mlae")
    )
    arrivals.process(
        streaming.UndefinedValueStream(spark, arrivals.out_dir, definitions)
    )

    # Copy the output without Spark's commit log to simulate a crash just after the job's own commit.
    crashed_dir = shutil.copytree(
        arrivals.out_dir, tmp_path / "stopped", ignore=shutil.ignore_patterns("commits")
    )
    arrivals.add(
        UPLOADS, typo, upload(4, 2, "M4", sex="mlae"), upload(5, 2, "M5", sex="NA")
    )
    job = arrivals.process(
        streaming.UndefinedValueStream(spark, str(crashed_dir), definitions)
    )
    assert rows(job.read()) == to_multiset(
        (date(2025, 1, 1), "sex", "mlae", 2, at(2)),
        (date(2025, 1, 2), "sex", "mlae", 1, at(24)),
    )


def test_id_allocation_survives_crash_and_deduplicates_retried_requests(
    spark, arrivals, tmp_path
):
    def make_request(request_id, group):
        return {"request_id": request_id, GROUP: group, "requested_at": at(0)}

    class CrashingStream(streaming.AllocationStream):
        def apply(self, batch, step):
            super().apply(batch, step)
            raise InterruptedError("stopped before the commit")

    arrivals.add(ID_REQUESTS, make_request(9, "g"), make_request(8, "typo"))
    arrivals.process(
        streaming.AllocationStream(
            spark, arrivals.out_dir, table(spark, RECORD_KEY, ("M00000004", "g"))
        )
    )
    arrivals.add(
        ID_REQUESTS, make_request(9, "g"), make_request(1, "g"), make_request(1, "g")
    )
    with pytest.raises(Exception, match="stopped before the commit"):
        arrivals.process(CrashingStream(spark, arrivals.out_dir))
    job = arrivals.process(streaming.AllocationStream(spark, arrivals.out_dir))

    assert rows(job.read(), "request_id", "molecular_id") == to_multiset(
        (9, "M00000005"), (1, "M00000006"), (8, None)
    )
    assert rows(job.registry()) == to_multiset(
        ("M00000004", "g"), ("M00000005", "g"), ("M00000006", "g")
    )

    write_table(
        tmp_path / "batch" / "id_requests.parquet",
        ID_REQUESTS.schema,
        [make_request(20, "g")],
    )
    assert rows(
        allocate_ids(spark, [arrivals.out_dir, tmp_path / "batch"]), "molecular_id"
    ) == to_multiset(("M00000007",))


def test_late_listing_line_updates_only_first_listed_at(spark, arrivals):
    arrivals.add(
        LISTING,
        make_listing_line(2, 5, "k", stage="tied"),
        make_listing_line(3, 5, "k", stage=""),
    )
    arrivals.process(streaming.CatalogStream(spark, arrivals.out_dir))
    arrivals.add(LISTING, make_listing_line(9, 1, "k", stage="late", size_bytes=7))
    catalog = arrivals.process(streaming.CatalogStream(spark, arrivals.out_dir)).read()
    assert rows(
        catalog, "line_id", "stage", "size_bytes", "first_listed_at"
    ) == to_multiset((3, "", None, at(1)))


def test_highest_transfer_id_wins_per_destination_regardless_of_arrival_order(
    spark, arrivals, tmp_path
):
    source = ObjectStore(str(tmp_path / "source"))
    destination = ObjectStore(str(tmp_path / "store"))
    for key in ("old", "new"):
        source.connect().write("scratch", key, [key.encode()])
    arrivals.add(
        MANIFEST,
        order(1, "old", "a", molecular_id="M1", stage="raw"),
        order(8, "new", "b", molecular_id="M8"),
    )
    arrivals.process(streaming.CopyStream(spark, arrivals.out_dir, source, destination))
    next_batch = [
        order(5, "new", "a", molecular_id="M5"),
        order(2, "old", "b", molecular_id="M2"),
        order(9, "old", "b"),
    ]
    arrivals.add(MANIFEST, *next_batch)
    job = arrivals.process(
        streaming.CopyStream(spark, arrivals.out_dir, source, destination)
    )

    checksum = hashlib.md5(b"new").hexdigest()
    delivered = rows(job.read(), "object_key", "molecular_id", "stage", "content_md5")
    assert delivered == to_multiset(
        ("a", "M5", None, checksum), ("b", "M8", None, checksum)
    )
    assert [(tmp_path / "store" / "vault" / key).read_bytes() for key in "ab"] == [
        b"new",
        b"new",
    ]
    assert rows(job.delivery.quarantine(), "transfer_id", "problem") == to_multiset(
        (9, "missing_molecular_id")
    )


def test_confirmation_accepts_either_feed_order_and_window_is_inclusive(
    spark, arrivals
):
    arrivals.add(
        MANIFEST,
        *[
            order(n, "s", key, hour=10)
            for n, key in enumerate(["late", "improved", "missed", ""])
        ],
    )
    arrivals.add(
        LISTING,
        make_listing_line(1, 20, "improved"),
        make_listing_line(2, 50, "early"),
        make_listing_line(3, 9.99, "missed"),
    )
    arrivals.process(streaming.ConfirmationStream(spark, arrivals.out_dir))
    arrivals.add(
        MANIFEST, order(4, "s", "early", hour=50), order(1, "s", "improved", hour=10)
    )
    arrivals.add(
        LISTING,
        make_listing_line(4, 34, "late"),
        make_listing_line(5, 11, "improved"),
        make_listing_line(6, 34.01, "missed"),
    )
    job = arrivals.process(streaming.ConfirmationStream(spark, arrivals.out_dir))

    assert rows(job.read(), "transfer_id", "confirmed_at", "status") == to_multiset(
        (0, at(34), "confirmed"),
        (1, at(11), "confirmed"),
        (2, None, "overdue"),
        (4, at(50), "confirmed"),
    )


def test_failed_copy_is_retried_in_later_batch(spark, arrivals, tmp_path):
    source = ObjectStore(str(tmp_path / "source"))
    destination = ObjectStore(str(tmp_path / "store"))
    source.connect().write("scratch", "s", [b"content"])
    # Create a file in place of the bucket directory so that every write fails.
    bucket_path = tmp_path / "store" / "vault"
    bucket_path.parent.mkdir()
    bucket_path.touch()
    arrivals.add(MANIFEST, order(1, "s", "a", molecular_id="M1"))
    assert (
        arrivals.process(
            streaming.CopyStream(spark, arrivals.out_dir, source, destination)
        )
        .read()
        .isEmpty()
    )
    bucket_path.unlink()
    arrivals.add(MANIFEST, order(2, "s", "b", molecular_id="M2"))
    job = arrivals.process(
        streaming.CopyStream(spark, arrivals.out_dir, source, destination)
    )
    assert rows(job.read(), "object_key", "molecular_id") == to_multiset(
        ("a", "M1"), ("b", "M2")
    )
    assert (bucket_path / "a").read_bytes() == b"content"


def get_scanned_partitions(df):
    """Return the partition directories left in a DataFrame's physical plan after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    partition_dirs = set()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            files = (
                leaf.relation()
                .location()
                .listFiles(leaf.partitionFilters(), leaf.dataFilters())
            )
            partition_dirs.update(
                re.findall(r"path=([^;]*/part=[^/]+)", files.toString())
            )
    return partition_dirs


@pytest.fixture
def partitions_read(monkeypatch, arrivals):
    """Compact the change log every two steps and return a function giving a table's (scanned, total) partitions."""
    scanned = set()
    original_changes = change_log.ChangeLog.changes

    def spy_changes(log, logged_table, near=None):
        df = original_changes(log, logged_table, near)
        scanned.update(get_scanned_partitions(df))
        return df

    monkeypatch.setattr(change_log, "COMPACTION_WIDTH", 2)
    monkeypatch.setattr(change_log.ChangeLog, "changes", spy_changes)
    return lambda table_name: (
        sum(
            f"/{table_name}.parquet/part=" in partition_dir for partition_dir in scanned
        ),
        len(list(Path(arrivals.out_dir).rglob(f"{table_name}.parquet/part=*"))),
    )


def test_spark_prunes_partitions_of_compacted_change_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "COMPACTION_WIDTH", 2)
    monkeypatch.setattr(change_log, "PARTITION_ROWS", 2)
    numbers_table = change_log.LoggedTable("numbers", "id bigint", partition="id")
    log = change_log.ChangeLog(spark, str(tmp_path / "log [1]"), [numbers_table])
    for n in range(7):
        with log.step(n) as step:
            step.write("numbers", spark.range(16 * n, min(16 * n + 16, 97)))
    pruned_df = log.changes(numbers_table, near=spark.range(3, 4))
    assert rows(pruned_df) == to_multiset((3,), (35,), (67,), (83,), (96,))
    assert {path.rpartition("=")[2] for path in get_scanned_partitions(pruned_df)} == {
        "3-of-32",
        "3-of-16",
    }
    assert (
        "PartitionFilters: [part"
        in pruned_df._jdf.queryExecution().sparkPlan().toString()
    )
    assert rows(log.changes(numbers_table, near=spark.range(0))) == to_multiset((96,))
    assert rows(log.read(numbers_table)) == rows(spark.range(97))


@pytest.fixture
def history_scans(monkeypatch):
    """Return a list that records the table name of each change log scan."""
    scanned_tables = []
    original_changes = change_log.ChangeLog.changes

    def spy_changes(log, logged_table, near=None):
        scanned_tables.append(logged_table.name)
        return original_changes(log, logged_table, near)

    monkeypatch.setattr(change_log.ChangeLog, "changes", spy_changes)
    return scanned_tables


def get_last_batch_metrics(*queries):
    """Return (input rows, updated state rows, total state rows), summed over each query's last micro-batch."""
    operators = [
        operator for query in queries for operator in query.lastProgress.stateOperators
    ]
    assert all(
        any(name.startswith("rocksdb") for name in operator.customMetrics)
        for operator in operators
    )
    input_rows = sum(query.lastProgress.numInputRows for query in queries)
    return (
        input_rows,
        sum(op.numRowsUpdated for op in operators),
        sum(op.numRowsTotal for op in operators),
    )


def test_state_updates_per_batch_do_not_grow_with_history(
    spark, arrivals, history_scans
):
    def measure_batch(record_numbers, hour, sex_fn):
        batch = [
            upload(
                10**6 * hour + n, hour, f"M{n}", subject_id=f"S{n // 20}", sex=sex_fn(n)
            )
            for n in record_numbers
        ]
        arrivals.add(UPLOADS, *batch)
        return get_last_batch_metrics(
            *streaming.SubjectAlertStream(spark, arrivals.out_dir)
            .start(str(arrivals.feed_dir))
            .queries
        )

    first_metrics = measure_batch(range(1000), 1, lambda n: "male")
    measure_batch(range(1000, 10_000), 1, lambda n: "male")
    last_metrics = measure_batch(range(10_000, 11_000), 2, lambda n: "male")
    assert last_metrics[1] == first_metrics[1] == 1000 + 50 + 50
    assert last_metrics[0] < 1.1 * first_metrics[0]
    assert last_metrics[2] == 11 * first_metrics[2]
    assert history_scans == []


def test_alerts_use_only_native_state_operators(spark, arrivals):
    arrivals.add(
        UPLOADS,
        *[
            upload(n, 1, f"M{n}", subject_id="S1", sex=sex)
            for n, sex in enumerate("fmm")
        ],
    )
    job = streaming.SubjectAlertStream(spark, arrivals.out_dir)
    queries = job.start(str(arrivals.feed_dir)).queries
    assert {
        op.operatorName for query in queries for op in query.lastProgress.stateOperators
    } == {"stateStoreSave"}
    assert rows(job.read()) == to_multiset(("S1", "sex", 2, 3))


def test_incremental_alerts_match_full_recompute_with_late_data_skew_and_replay(
    spark, arrivals, tmp_path
):
    rng, sent_rows = random.Random(2), []

    def send_batch():
        batch = [
            upload(
                len(sent_rows) + n,
                rng.randrange(9),
                rng.choice(["M0", f"M{rng.randrange(150)}", f"M{rng.randrange(150)}"]),
                subject_id=rng.choice(
                    ["S0", "NA", f"S{rng.randrange(30)}", f"S{rng.randrange(30)}"]
                ),
                sex=rng.choice(["male", "male", "female", "", None]),
                age_at_diagnosis=rng.choice([7, 7, 7, rng.randrange(90), None]),
            )
            for n in range(200)
        ]
        sent_rows.extend(batch)
        arrivals.add(UPLOADS, *batch, *rng.sample(sent_rows, 50))

    def compute_expected_alerts():
        sorted_rows = sorted(
            sent_rows, key=lambda row: (row["submitted_at"], row["upload_row_id"])
        )
        values = defaultdict(list)
        for row in {row["molecular_id"]: row for row in sorted_rows}.values():
            for field in ("sex", "age_at_diagnosis"):
                values[row["subject_id"], field] += (
                    [row[field]] if row[field] not in ("", None) else []
                )
        return to_multiset(
            *[
                (*key, len(set(v)), len(v))
                for key, v in values.items()
                if len(set(v)) > 1 and key[0] != "NA"
            ]
        )

    send_batch()
    arrivals.process(streaming.SubjectAlertStream(spark, arrivals.out_dir))

    class CrashingStream(streaming.SubjectAlertStream):
        def _commit(self, batch, batch_id):
            super()._commit(batch, batch_id)
            raise InterruptedError("stopped between the two commits")

    send_batch()
    with pytest.raises(Exception, match="between the two commits"):
        arrivals.process(CrashingStream(spark, arrivals.out_dir))
    send_batch()
    job = streaming.SubjectAlertStream(spark, arrivals.out_dir)
    query = job.start(str(arrivals.feed_dir), every="1 second")
    query.processAllAvailable()
    query.stop()
    assert rows(job.read()) == compute_expected_alerts()


def test_late_and_duplicate_transfers_are_resolved_from_keyed_state_only(
    spark, arrivals, history_scans, tmp_path
):
    source = ObjectStore(str(tmp_path / "source"))
    destination = ObjectStore(str(tmp_path / "store"))
    source.connect().write("scratch", "s", [b"content"])
    history = [order(n, "s", f"k{n}", molecular_id="M1") for n in range(100, 400)]
    arrivals.add(MANIFEST, *history)
    arrivals.process(streaming.CopyStream(spark, arrivals.out_dir, source, destination))
    arrivals.add(
        MANIFEST,
        *[order(n, "s", f"k{100 + n}", molecular_id="stale") for n in range(20)],
        *history[-10:],
    )
    job = streaming.CopyStream(spark, arrivals.out_dir, source, destination)
    query = job.start(str(arrivals.feed_dir))
    query.awaitTermination()
    assert (get_last_batch_metrics(query), history_scans) == ((30, 30, 300), [])
    assert job.log.segments()[-1].read("tagged_objects").isEmpty()
    assert rows(job.read(), "molecular_id") == to_multiset(*[("M1",)] * 300)


def test_late_listing_line_scans_only_adjacent_date_partitions(
    spark, arrivals, partitions_read
):
    batches = [
        [
            (MANIFEST, order(day, "s", f"k{day}", hour=24 * day + 12))
            for day in range(14)
        ],
        [
            (LISTING, make_listing_line(day, 24 * day + 12, "other"))
            for day in range(14)
        ],
        [
            (LISTING, make_listing_line(20, 49, "k1")),
            (LISTING, make_listing_line(21, 24 * 13 + 13, "k13")),
            (MANIFEST, order(30, "s", "other", 24)),
        ],
    ]
    for batch in batches:
        for feed, record in batch:
            arrivals.add(feed, record)
        (arrivals.feed_dir / LISTING.name).mkdir(exist_ok=True)
        job = arrivals.process(streaming.ConfirmationStream(spark, arrivals.out_dir))
    assert (partitions_read("deliveries"), partitions_read("sightings")) == (
        (4, 14),
        (2, 14),
    )
    confirmed = rows(
        job.read().filter("status = 'confirmed'"), "transfer_id", "confirmed_at"
    )
    assert confirmed == to_multiset((1, at(49)), (13, at(24 * 13 + 13)), (30, at(36)))
