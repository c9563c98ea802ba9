"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from curarium.cli import JOBS
from curarium.operators.releases import sample_sheet
from curarium.operators.upsert import apply_patch
from curarium.sources.registry import load_registry
from curarium.sources.tables import read_table
from tests.support import get_physical_plan, table


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_objects",
        "group_quality_scorecard",
        "reconcile_objects_records",
        "summary_drift",
        "undefined_annotations",
        "upload_subject_conflicts",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    shuffling, sample_dir, name
):
    plan = get_physical_plan(JOBS[name](shuffling, sample_dir))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_group_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        load_registry(spark, sample_dir, ["lab_alder", "lab_birch"]).select("tissue")
    )
    assert "PushedFilters: [In(redcap_data_access_group" in plan
    assert "ReadSchema: struct<redcap_data_access_group:string,tissue:string>" in plan


def test_sample_sheet_filters_to_sequencing_reads_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        sample_sheet(
            read_table(spark, sample_dir, "object_listing"),
            load_registry(spark, sample_dir),
        )
    )
    assert "PushedFilters: [Or(StringEndsWith(object_key" in plan
    assert "partial_max_by" in plan


def test_small_patch_shuffles_only_ids_of_large_registry(spark):
    registry = spark.range(10**9).selectExpr(
        "concat('M', id) AS molecular_id", "hex(id) AS notes"
    )
    plan = get_physical_plan(
        apply_patch(registry, table(spark, "molecular_id, notes", ("M1", "edited")))
    )
    update_plan, insert_plan = plan.split("LeftAnti")
    assert "hashpartitioning" not in update_plan
    assert "hex(" not in insert_plan
