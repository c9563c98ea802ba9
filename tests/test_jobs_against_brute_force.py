"""Test jobs that have no SQL equivalent against brute-force references, error bounds or held-out accuracy."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel

from curarium.learning.labels import classify
from curarium.learning.unusual import MIN_CONFLICT_BITS
from curarium.model import GROUP
from tests import brute_force
from tests.support import read_rows, rows


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, job_runs):
    job_runs.start(
        *[
            item.name.removeprefix("test_")
            for item in request.session.items
            if item.module is request.module
        ]
    )


@pytest.fixture(scope="module")
def records(awkward_dir):
    return read_rows(awkward_dir, "registry_records")


@pytest.fixture(scope="module")
def listing(awkward_dir):
    return read_rows(awkward_dir, "object_listing")


def test_replay_copy_requests(job_runs, awkward_dir, records):
    field_types = {
        field["field_name"]: field["field_annotation"]
        for field in read_rows(awkward_dir, "field_dictionary")
    }
    expected = brute_force.replay_copy_requests(
        read_rows(awkward_dir, "copy_requests"), records, field_types
    )
    assert rows(job_runs["replay_copy_requests"].result) == expected


def test_identity_clusters(job_runs, records):
    assert rows(job_runs["identity_clusters"].result) == brute_force.identity_clusters(
        records
    )


def test_near_duplicate_records(job_runs, records):
    expected = brute_force.similar_pairs(
        records, list(records[0])[2:37], threshold=0.9, min_filled=10
    )
    assert expected
    assert rows(job_runs["near_duplicate_records"].result) == expected


def test_suggest_value_corrections(job_runs, awkward_dir, records):
    allowed_values = defaultdict(set)
    for row in read_rows(awkward_dir, "vocab_definitions"):
        if row["value_type"] == "categorical" and row["annotation_value"] not in (
            None,
            "",
            "NA",
        ):
            allowed_values[row["annotation"]].add(row["annotation_value"])
    invalid_cells = [
        (record["molecular_id"], name, value)
        for record in records
        for name, value in record.items()
        if value and name in allowed_values and value not in allowed_values[name]
    ]
    counts = Counter((name, value) for _, name, value in invalid_cells)
    suggestions = {
        (name, value): brute_force.nearest_value(value, allowed_values[name])
        for name, value in counts
    }

    run = job_runs["suggest_value_corrections"]
    assert rows(run.result) == Counter(
        (*field_value, count, *suggestions[field_value])
        for field_value, count in counts.items()
    )
    expected_patch = Counter(
        (key, name, value, suggestions[name, value][0])
        for key, name, value in invalid_cells
        if suggestions[name, value][0]
    )
    assert (
        Counter(tuple(cell.values()) for cell in run.written("patch")) == expected_patch
    )


def test_approx_field_cardinality(job_runs, records):
    values_by_key = defaultdict(list)
    for record in records:
        for name, value in record.items():
            if name != GROUP and not name.endswith("_complete"):
                for scope in (("group", record[GROUP] or None), ("all", None)):
                    values_by_key[*scope, name] += [value] if value else []
    estimates = {
        row[:3]: row[3:] for row in rows(job_runs["approx_field_cardinality"].result)
    }
    assert estimates.keys() == values_by_key.keys()
    for key, (non_null_count, estimate) in estimates.items():
        assert non_null_count == len(values_by_key[key])
        assert estimate == pytest.approx(len(set(values_by_key[key])), rel=0.05)


def test_approx_object_size_quantiles(job_runs, listing):
    sizes = defaultdict(list)
    for line in brute_force.latest_lines(listing):
        if line["size_bytes"] is not None:
            sizes[line["bucket_name"], line["stage"] or None].append(line["size_bytes"])
    result = rows(job_runs["approx_object_size_quantiles"].result)
    assert Counter(row[:3] for row in result) == Counter(
        (*key, percentile) for key in sizes for percentile in (1, 25, 50, 75, 99)
    )
    for bucket, stage, percentile, count, estimate in result:
        sorted_sizes = sorted(sizes[bucket, stage])
        min_rank = math.floor((percentile / 100 - 0.005) * count)
        max_rank = math.ceil((percentile / 100 + 0.005) * count)
        assert count == len(sorted_sizes)
        assert estimate in sorted_sizes[max(min_rank - 1, 0) : max_rank]


def test_approx_heavy_datasets(job_runs, listing):
    counts = Counter(line["molecular_id"] for line in listing if line["molecular_id"])
    expected = Counter(
        (molecular_id, count, counts.total())
        for molecular_id, count in counts.items()
        if count * 1000 >= counts.total()
    )
    assert rows(job_runs["approx_heavy_datasets"].result) == expected


def check_predictions(run, label_col, prediction_col, get_context):
    predictions = run.result.to_pylist()
    splits = {
        role: [row for row in predictions if row["row_role"] == role]
        for role in ("train", "test", "unlabelled")
    }
    train, test = (
        [(get_context(row), row[label_col]) for row in splits[role]]
        for role in ("train", "test")
    )
    accuracy = sum(
        row[label_col] == row[prediction_col] for row in splits["test"]
    ) / len(test)

    assert accuracy >= brute_force.majority_accuracy(train, test) - 0.03
    assert {row[prediction_col] for row in predictions} <= {label for _, label in train}
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    assert run.written("accuracy") == [
        {"test_rows": len(test), "accuracy": pytest.approx(accuracy)}
    ]
    assert len(run.written("suggestions")) == len(splits["unlabelled"]) > 0


def test_impute_assay_type(job_runs, spark, awkward_dir, records):
    run = job_runs["impute_assay_type"]
    context_by_id = {
        record["molecular_id"]: (record["material"], record["platform"])
        for record in records
    }
    assert sorted(run.result["molecular_id"].to_pylist()) == sorted(context_by_id)
    check_predictions(
        run,
        "known_type",
        "predicted_type",
        lambda row: context_by_id[row["molecular_id"]],
    )

    saved_model = PipelineModel.load(str(run.version_dir / "model"))
    unlabelled_df = spark.read.parquet(
        str(awkward_dir / "registry_records.parquet")
    ).drop("assay_type")
    rescored_df = classify(
        unlabelled_df, saved_model, ["molecular_id"], "predicted_type"
    )
    assert rows(rescored_df) == rows(
        run.result, "molecular_id", "predicted_type", "confidence"
    )


def test_predict_object_stage(job_runs, listing):
    run = job_runs["predict_object_stage"]
    assert run.result.num_rows == len(brute_force.latest_lines(listing))
    check_predictions(
        run,
        "known_stage",
        "predicted_stage",
        lambda row: row["object_key"].rsplit(".")[-1],
    )


def test_score_unusual_records(job_runs, records):
    @cache
    def compute_plausibility(field, value, *context):
        matching_records = (
            record
            for record in records
            if not context or record[context[0]] == context[1]
        )
        counts = Counter(
            record[field]
            for record in matching_records
            if record[field] not in (None, "", "NA")
        )
        return (
            sum(min(count, counts[value]) for count in counts.values()) / counts.total()
        )

    def compute_conflict_bits(record, fields):
        left, right = ((field, record[field]) for field in fields)
        return max(
            math.log2(compute_plausibility(*a) / compute_plausibility(*a, *b))
            for a, b in ((left, right), (right, left))
        )

    ranking = (
        job_runs["score_unusual_records"].result.sort_by("unusual_rank").to_pylist()
    )
    scores = [row["score"] for row in ranking]
    assert [row["unusual_rank"] for row in ranking] == list(range(1, len(records) + 1))
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > 0
    records_by_id = {record["molecular_id"]: record for record in records}
    verified_count = 0
    for row in ranking:
        record = records_by_id[row["molecular_id"]]
        populated_fields = [
            name
            for name in ("material", "extraction_kit", "assay_type")
            if record[name] not in (None, "", "NA")
        ]
        assert all(
            compute_conflict_bits(record, pair)
            <= max(row["score"], MIN_CONFLICT_BITS) + 1e-5
            for pair in combinations(populated_fields, 2)
        )
        if row["score"] and all(
            record[row[f"field_{n}"]] == row[f"value_{n}"] for n in (1, 2)
        ):
            assert row["score"] == pytest.approx(
                compute_conflict_bits(record, (row["field_1"], row["field_2"])),
                abs=1e-5,
            )
            verified_count += 1
    assert verified_count > 100


def test_link_duplicate_subjects(job_runs, records):
    def get_normalized_values(subject, field):
        return {
            (record[field] or "").strip().lower()
            for record in records
            if record["subject_id"] == subject
        }

    links = job_runs["link_duplicate_subjects"].result.to_pylist()
    assert links
    for link in links:
        assert link["duplicate_of"] < link["subject_id"]
        for field in link["agreeing_fields"].split(","):
            assert get_normalized_values(
                link["subject_id"], field
            ) & get_normalized_values(link["duplicate_of"], field)
