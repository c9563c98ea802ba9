"""Match tumor datasets with normal datasets for paired analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, expr

from curarium.functions import sql
from curarium.model import RECORD_ID, SUBJECT_ID
from curarium.operators.columns import missing_to_null
from curarium.runtime.scratch import materialize
from curarium.scaling.ordered import OrderedWindow
from curarium.scaling.skew import lookup

PAIRING_KEYS = [SUBJECT_ID, "assay_type"]


def pair_tumors(records: DataFrame) -> DataFrame:
    """Pair each tumor record with the normal of the same subject and assay type with the nearest collection date.

    The lowest normal id is used to break ties, and as a fallback when no date difference can be computed.
    Tumors and normals are unioned and ordered by date, and each tumor is compared only with the previous
    and next normal. This avoids a many-to-many join for subjects with many of both.
    """
    day = f"unix_date({sql.as_date('collection_date')}) AS day"
    samples = missing_to_null(
        records.selectExpr(RECORD_ID, *PAIRING_KEYS, "tumor_status", day),
        keep=[RECORD_ID],
    )
    tumors = samples.filter("tumor_status = 'tumor'").select(
        col(RECORD_ID).alias("tumor_id"), *PAIRING_KEYS, "day"
    )
    normals = samples.filter("tumor_status = 'normal'").dropna(subset=PAIRING_KEYS)
    daily_aggs = [F.min(RECORD_ID).alias("normal_id"), count("*").alias("normals")]
    daily_normals = normals.groupBy(*PAIRING_KEYS, "day").agg(*daily_aggs)
    events = materialize(tumors.unionByName(daily_normals, allowMissingColumns=True))

    has_keys_and_day = " AND ".join(
        f"{name} IS NOT NULL" for name in [*PAIRING_KEYS, "day"]
    )
    normal_expr = "IF(tumor_id IS NULL, struct(day, normal_id), NULL)"
    window = OrderedWindow.of(
        events.filter(has_keys_and_day), PAIRING_KEYS, ["day", "tumor_id"]
    )
    windowed = (
        window.with_previous({"earlier": normal_expr})
        .with_next({"later": normal_expr})
        .rows
    )
    all_tumors = windowed.unionByName(
        events.filter(f"NOT ({has_keys_and_day})"), True
    ).filter("tumor_id IS NOT NULL")

    candidate_aggs = [
        F.min("normal_id").alias("first_normal"),
        F.sum("normals").alias("candidates"),
    ]
    candidate_stats = (
        events.filter("tumor_id IS NULL").groupBy(PAIRING_KEYS).agg(*candidate_aggs)
    )
    distances = "transform(array_compact(array(earlier, later)), n -> struct(abs(n.day - day) AS days, n.normal_id))"
    joined = lookup(
        all_tumors,
        candidate_stats,
        PAIRING_KEYS,
        "left",
        spread_by=["tumor_id"],
        keys_like=events,
    )
    return joined.withColumn("nearest", array_min(expr(distances))).selectExpr(
        "tumor_id",
        *PAIRING_KEYS,
        "coalesce(nearest.normal_id, first_normal) AS normal_id",
        "nearest.days AS days_apart",
        "coalesce(candidates, 0) AS candidate_count",
    )
