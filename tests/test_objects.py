import pytest

from curarium.operators.objects import plan_retagging, reconcile
from curarium.operators.releases import sample_sheet
from curarium.operators.storage import storage_rollup, find_undersized_objects
from tests.support import RECORD_KEY, at, to_multiset, rows, table

TAG_COLUMNS = "molecular_id, stage, assay_type"
LISTING_SCHEMA = f"line_id bigint, listed_at timestamp, bucket_name, object_key, size_bytes bigint, {TAG_COLUMNS}"


def make_listing(spark, *entries):
    """Build a listing from ``(hour, key, size, record id, stage, assay type)`` tuples, with sequential line IDs."""
    return table(
        spark,
        LISTING_SCHEMA,
        *[
            (line_id, at(hour), "vault", *rest)
            for line_id, (hour, *rest) in enumerate(entries)
        ],
    )


@pytest.fixture(scope="module")
def records(spark):
    schema = f"{RECORD_KEY}, study_id, assay_type"
    return table(
        spark, schema, ("M00000001", "elm", "ST1", "exome"), ("M00000002", "", None, "")
    )


@pytest.fixture(scope="module")
def listing(spark):
    return make_listing(
        spark,
        (5, "a_R1.fastq.gz", 1, "M00000002", "raw", None),
        (5, "a_R1.fastq.gz", 10, "M00000001", "raw", "exome"),
        (1, "a_R1.fastq.gz", 2, "M00000002", "raw", None),
        (1, "a_R2.fastq.gz", None, "M00000001", "raw", "genome"),
        (1, "b_R2.fastq.gz", 5, "M00000001", "", "exome"),
        (1, "x/M00000002/M00000001/log", 7, "", None, "panel"),
        (1, "xM00000001/log", 3, "m00000001", None, None),
    )


def test_reconcile_uses_latest_listing_entry_per_object(listing, records):
    assert rows(reconcile(listing, records)) == to_multiset(
        ("M00000001", "elm", "complete", 3, 2, 15),
        ("M00000002", None, "no_objects", 0, 0, 0),
        ("m00000001", None, "no_record", 1, 0, 3),
        (None, None, "untagged", 1, 0, 7),
    )


def test_rollup_distinguishes_null_keys_from_subtotals(listing, records):
    assert rows(
        storage_rollup(listing, records).filter("detail_level < 2")
    ) == to_multiset(
        (0, None, None, None, 5, 25, 2),
        (1, None, None, None, 2, 10, 1),
        (1, "elm", None, None, 3, 15, 1),
    )


def test_missing_id_is_recovered_from_first_fully_matching_key_segment(
    listing, records
):
    plan = plan_retagging(listing, records)
    assert rows(plan.changes.drop("bucket_name")) == to_multiset(
        ("a_R2.fastq.gz", "assay_type", "genome", "exome", "tag"),
        ("x/M00000002/M00000001/log", "molecular_id", None, "M00000002", "key"),
    )
    assert rows(plan.unmatched, "object_key") == to_multiset(("xM00000001/log",))


def test_read_files_are_paired_by_filename_stem(listing, records):
    assert rows(
        sample_sheet(listing, records, fields=[]),
        "read1_uri",
        "read2_uri",
        "is_paired",
        "total_bytes",
    ) == to_multiset(
        ("s3://vault/a_R1.fastq.gz", "s3://vault/a_R2.fastq.gz", True, 10),
        (None, "s3://vault/b_R2.fastq.gz", False, 5),
    )


def test_reports_empty_files_and_files_far_below_median_size_for_their_type(spark):
    sizes = {f"{i}.vcf.gz": 5_001_234 for i in range(20)} | {
        f"{i}.md5": 500 for i in range(5)
    }
    sizes |= {
        "fine.vcf.gz": 50_000,
        "unknown.vcf.gz": None,
        "fine.md5": 30,
        "rare.cram": 10**9,
    }
    undersized = {
        "cut.vcf.gz": 10_000,
        "empty.vcf.gz": 0,
        "lone.txt.gz": 0,
        "README": 0,
        "empty.md5": 0,
        "cut.cram": 9,
    }
    entries = [
        (0, key, size, None, None, None) for key, size in (sizes | undersized).items()
    ]
    medians = [5_000_000, 5_000_000, None, None, 500, 10**9]
    result_df = find_undersized_objects(make_listing(spark, *entries))
    assert rows(result_df, "object_key", "median_bytes") == to_multiset(
        *zip(undersized, medians, strict=True)
    )
