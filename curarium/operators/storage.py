"""Report on the storage usage of objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    regexp_extract,
    struct,
)

from curarium.model import GROUP, OBJECT_KEY_COLUMNS, RECORD_ID
from curarium.operators.objects import (
    get_latest_objects,
    join_by_tag,
    select_record_annotations,
    total_bytes,
)
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import find_hot_keys, lookup

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def storage_rollup(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Roll up object, byte and dataset totals by access group, study and stage.

    ``detail_level`` is the number of those three dimensions that a row is grouped by.
    """
    per_dataset = (
        get_latest_objects(listing, [RECORD_ID, "stage", "size_bytes"])
        .groupBy(RECORD_ID, "stage")
        .agg(count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
    )
    dimensions = [GROUP, "study_id", "stage"]
    return (
        join_by_tag(
            per_dataset,
            listing,
            select_record_annotations(records, [GROUP, "study_id"]),
            "left",
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("objects").alias("object_count"),
            total_bytes("bytes"),
            count_distinct(RECORD_ID).alias("dataset_count"),
        )
        .select(
            "detail_level", *dimensions, "object_count", "total_bytes", "dataset_count"
        )
    )


def duplicate_objects(listing: DataFrame) -> DataFrame:
    """Return one row per duplicated ETag and size, with the oldest copy and the bytes reclaimable from the rest."""
    objects = get_latest_objects(
        listing, ["etag", "size_bytes", "last_modified", RECORD_ID]
    )
    sort_key = struct(
        col("last_modified").isNull(), "last_modified", *OBJECT_KEY_COLUMNS
    )
    return (
        objects.filter("etag IS NOT NULL AND size_bytes > 0")
        .groupBy("etag", "size_bytes")
        .agg(
            count("*").alias("copy_count"),
            count_distinct(RECORD_ID).alias("dataset_count"),
            F.min(sort_key).alias("keeper"),
        )
        .filter("copy_count > 1")
        .selectExpr(
            "etag",
            "size_bytes",
            "copy_count",
            "size_bytes * (copy_count - 1) AS reclaimable_bytes",
            "dataset_count",
            "keeper.bucket_name AS keeper_bucket",
            "keeper.object_key AS keeper_key",
        )
    )


def estimate_size_quantiles(
    listing: DataFrame, levels: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate object size percentiles per bucket and stage using mergeable sketches."""
    estimates = percentile_approx(
        "size_bytes", [level / 100 for level in levels], QUANTILE_ACCURACY
    )
    return (
        get_latest_objects(listing, ["stage", "size_bytes"])
        .dropna(subset=["size_bytes"])
        .groupBy("bucket_name", "stage")
        .agg(
            count("*").alias("object_count"),
            map_from_arrays(lit(list(levels)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile_level", "size_estimate"))
        .select(
            "bucket_name", "stage", "percentile_level", "object_count", "size_estimate"
        )
    )


def find_undersized_objects(listing: DataFrame, max_share: float = 0.01) -> DataFrame:
    """Find objects that are empty or likely truncated: under ``max_share`` of their file type's ``median_bytes``.

    The file type is the key's last extension, plus the preceding one if the last is ``gz``. Keys with
    no extension form their own type. The median is the upper median of the type's non-empty files,
    truncated to three significant digits so that it can be computed exactly from a small histogram.
    """
    file_type = regexp_extract("object_key", r"\.([^./]+(?:\.gz)?)\z", 1)
    objects = get_latest_objects(listing, [RECORD_ID, "size_bytes"]).filter(
        "size_bytes >= 0"
    )
    typed_objects = materialize(objects.withColumn("file_type", file_type))
    size_bin = expr(
        "CAST(rpad(left(string(size_bytes), 3), length(string(size_bytes)), '0') AS BIGINT) AS leading"
    )
    type_window = Window.partitionBy("file_type")
    counts = {
        "peers": F.sum("count").over(type_window),
        "up_to": F.sum("count").over(type_window.orderBy("leading")),
    }
    histogram = (
        typed_objects.filter("size_bytes > 0")
        .groupBy("file_type", size_bin)
        .count()
        .withColumns(counts)
    )
    medians = (
        histogram.filter("2 * up_to > peers")
        .groupBy("file_type")
        .agg(F.min("leading").alias("median_bytes"))
    )
    joined = lookup(
        typed_objects,
        materialize(medians),
        ["file_type"],
        "left",
        spread_by=OBJECT_KEY_COLUMNS,
    )
    return joined.filter(
        (col("size_bytes") == 0) | (col("size_bytes") / col("median_bytes") < max_share)
    )


def find_heavy_hitter_datasets(
    listing: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the record ids that appear on at least ``min_share`` of the feed's tagged lines, counting duplicates."""
    tags = listing.select(RECORD_ID).filter(col(RECORD_ID) != "")
    return find_hot_keys(tags, [RECORD_ID], min_share).toDF(
        RECORD_ID, "line_estimate", "total_lines"
    )
