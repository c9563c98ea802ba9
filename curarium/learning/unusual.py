"""Anomaly detection that ranks records by how implausible their combinations of annotation values are.

Plausibility is 1 for a field's most frequent value, and decreases as a value becomes rarer than the
others (the possibility measure of Dubois and Prade). Unlike a probability, it stays near 1 when a field
has hundreds of equally frequent values. Two values conflict if one is far less plausible given the other
than it is overall, such as an RNA kit on DNA material. A misspelling is equally implausible in every
context, so it produces no conflicts and is left to the vocabulary audit.

All counts are stored in DataFrames, so field cardinality is unlimited. Each record has hundreds of value
pairs, which are too many to shuffle. Pairs of frequent values have low cardinality, so they are aggregated
or joined map-side. For the remaining pairs, the record is shuffled once per rare value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, log2, struct

from curarium.functions import sql
from curarium.functions.sql import literal, quote
from curarium.model import RECORD_ID
from curarium.operators.columns import require_columns, unpivot_to_cells
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe, get_shuffle_partitions
from curarium.scaling.ordered import number_rows
from curarium.scaling.skew import lookup

# Number of quantile bins for numeric and date fields.
NUM_BINS = 16
# Conflicts below this threshold are treated as ordinary correlation.
MIN_CONFLICT_BITS = 2.0
# A value is frequent if it occurs in more than 1 in N records, so each field has fewer than N frequent values.
COMMON_ONE_IN = 1000
# Target number of cells per task when counting rare-value co-occurrences, sized to avoid spilling.
CELLS_PER_TASK = 4_000_000
CONFLICT_COLUMNS = ["field_1", "value_1", "field_2", "value_2"]
# Field treatments: categorical, binned as numbers, binned as dates, or excluded.
CATEGORIES, NUMBERS, DATES, LEFT_OUT = TREATMENTS = (
    "categories",
    "numbers",
    "dates",
    "left_out",
)


class ConflictModel(NamedTuple):
    """A model of conflicting value pairs, trained on a set of records.

    Attributes:
        values: SQL expression for each field's value or bin label.
        clashes: The conflicting value pairs, with their strength in ``bits``.
        coded: The encoded training ``records``, retained to avoid encoding them again for ranking.
        treatments: Whether each field was treated as categorical, binned, or excluded.
        common: Mapping from the hash code of each frequent value to its field index.
    """

    values: Mapping[str, str]
    clashes: DataFrame
    records: DataFrame
    coded: DataFrame
    treatments: Mapping[str, str]
    common: Mapping[int, int]


def _parse_number_sql(name: str) -> str:
    pattern = r"\A *-?[0-9]{1,18}(?:\.[0-9]+)? *\z"
    return f"CAST(regexp_substr({quote(name)}, r'{pattern}') AS DOUBLE)"


def _parse_epoch_day_sql(name: str) -> str:
    return f"unix_date({sql.as_date(name)})"


def _bin_label_sql(numeric_expr: str, edges: Mapping[float, str]) -> str:
    """Return SQL that maps a number to its bin label, given the bins' upper edges and their display strings."""
    edge_labels = list(edges.values())
    labels = [
        f"up to {edge_labels[0]}",
        *(
            f"over {low} up to {high}"
            for low, high in zip(edge_labels, edge_labels[1:], strict=False)
        ),
    ]
    branches = " ".join(
        f"WHEN m <= {edge}D THEN '{label}'"
        for edge, label in zip(edges, labels, strict=True)
    )
    return f"transform(array({numeric_expr}), m -> CASE {branches} WHEN m IS NOT NULL THEN 'over {edge_labels[-1]}' END)[0]"


def _infer_field_treatments(
    records: DataFrame, fields: Sequence[str]
) -> dict[str, str]:
    """Infer treatments: bin high-cardinality numbers and dates, and exclude mostly unique fields like ids and notes."""
    cells = unpivot_to_cells(records, [], fields).filter(
        "field_value NOT IN ('', 'NA')"
    )
    value_counts = cells.groupBy("field_name", "field_value").agg(count("*").alias("n"))
    parsed = value_counts.selectExpr(
        "*",
        f"{_parse_number_sql('field_value')} AS number",
        f"{_parse_epoch_day_sql('field_value')} AS day",
    )
    agg_exprs = [
        "sum(n)",
        "count(*)",
        "sum(nvl2(number, n, 0))",
        "sum(nvl2(day, n, 0))",
    ]
    treatments = dict.fromkeys(fields, LEFT_OUT)
    for name, total_count, distinct_count, numeric_count, date_count in (
        parsed.groupBy("field_name").agg(*map(F.expr, agg_exprs)).collect()
    ):
        if (
            distinct_count > 2 * NUM_BINS
            and 2 * max(numeric_count, date_count) > total_count
        ):
            treatments[name] = NUMBERS if numeric_count > date_count else DATES
        elif 2 * distinct_count <= total_count:
            treatments[name] = CATEGORIES
    return treatments


def _build_field_expressions(
    records: DataFrame, treatments: Mapping[str, str]
) -> dict[str, str]:
    """Build a SQL expression for the value or bin label of each included field."""
    quantile_levels = sql.array(f"{i / NUM_BINS}D" for i in range(1, NUM_BINS))
    parsers = {NUMBERS: _parse_number_sql, DATES: _parse_epoch_day_sql}
    field_exprs = {
        name: sql.missing_as_null(name)
        for name, treatment in treatments.items()
        if treatment == CATEGORIES
    }
    numeric_exprs = {
        name: parsers[treatment](name)
        for name, treatment in treatments.items()
        if treatment in parsers
    }
    quantiles = [
        F.expr(f"percentile_approx({expr}, {quantile_levels})")
        for expr in numeric_exprs.values()
    ]
    for name, edges in zip(
        numeric_exprs,
        records.agg(*quantiles).first() if numeric_exprs else (),
        strict=True,
    ):
        if edges:
            is_date = treatments[name] == DATES
            labels = (
                str(date(1970, 1, 1) + timedelta(edge)) if is_date else f"{edge:.15g}"
                for edge in edges
            )
            field_exprs[name] = _bin_label_sql(
                numeric_exprs[name], dict(zip(edges, labels, strict=True))
            )
    return dict(sorted(field_exprs.items()))


def _cells(field_exprs: Mapping[str, str]) -> str:
    """Return SQL for an array of a record's cells in field order, with a hash code for each non-null value."""
    cell_structs = (
        f"struct({literal(name)}, {expr})" for name, expr in field_exprs.items()
    )
    encoded_cell = "struct(nvl2(cell.value, xxhash64(cell), NULL) AS code, cell.field AS field, cell.value AS value)"
    return f"transform({sql.array(cell_structs, 'struct<field: string, value: string>')}, cell -> {encoded_cell})"


def _encode_records(records: DataFrame, field_exprs: Mapping[str, str]) -> DataFrame:
    # Each record explodes into hundreds of pairs, so repartition even small inputs for full parallelism.
    repartitioned = records.repartition(
        get_shuffle_partitions(records.sparkSession), RECORD_ID
    )
    with_cells = repartitioned.selectExpr(RECORD_ID, f"{_cells(field_exprs)} AS cells")
    return materialize(with_cells.withColumn("codes", col("cells.code")))


def _is_frequent_sql(code: str, frequent_codes: Mapping[int, int]) -> str:
    return (
        f"{code} IN ({', '.join(f'{value}L' for value in frequent_codes)})"
        if frequent_codes
        else "false"
    )


def _explode_frequent_pairs(
    encoded: DataFrame, frequent_codes: Mapping[int, int]
) -> DataFrame:
    """Return one row per pair of frequent values in each record, with each pair in field order."""
    frequent_only = encoded.selectExpr(
        RECORD_ID,
        f"filter(codes, code -> {_is_frequent_sql('code', frequent_codes)}) AS codes",
    )
    exploded = frequent_only.selectExpr(
        RECORD_ID, "codes", "posexplode(codes) AS (place, code_1)"
    )
    return exploded.selectExpr(
        RECORD_ID, "code_1", "explode(slice(codes, place + 2, size(codes))) AS code_2"
    )


def _explode_rare_values(
    encoded: DataFrame, frequent_codes: Mapping[int, int]
) -> DataFrame:
    """Return one row per rare value (``given``) in each record, along with all of the record's ``codes``."""
    cells = encoded.selectExpr(
        RECORD_ID, "codes", "posexplode(codes) AS (given_place, given)"
    )
    return cells.filter(
        f"given IS NOT NULL AND NOT {_is_frequent_sql('given', frequent_codes)}"
    )


def _count_cooccurrences(holders: DataFrame) -> DataFrame:
    """Count the ``records`` in which each ``given`` value co-occurs with each other ``code``."""
    cells = holders.selectExpr(
        "given", "given_place", "posexplode(codes) AS (place, code)"
    )
    other_cells = cells.filter("code IS NOT NULL AND place != given_place")
    return other_cells.groupBy(*cells.columns).agg(count("*").alias("records"))


def _plausibility(group_cols: Sequence[str], num_values: Column) -> Column:
    """Return the fraction of a group's records left after capping every value's count at the current row's count.

    ``num_values`` is the number of distinct values that the row represents.
    """
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("records")
    record_count = col("records") * num_values
    capped_total = F.sum(record_count).over(running_window) + col("records") * (
        F.sum(num_values).over(group_window) - F.sum(num_values).over(running_window)
    )
    return (capped_total / F.sum(record_count).over(group_window)).alias("plausibility")


def _add_plausibility(
    counts: DataFrame, group_cols: Sequence[str], max_plausibility: float = 1.0
) -> DataFrame:
    """Add each value's plausibility within its group, keeping rows at or below ``max_plausibility``.

    Within a group, plausibility depends only on a value's count. A group of n records has fewer than
    sqrt(2n) distinct counts, so window partitions stay small for groups of any size.
    """
    count_histogram = counts.groupBy(*group_cols, "records").agg(
        count("*").alias("values")
    )
    plausibilities = count_histogram.select(
        *group_cols, "records", _plausibility(group_cols, col("values"))
    )
    within_threshold = materialize(
        plausibilities.filter(col("plausibility") <= max_plausibility)
    )
    return lookup(
        counts, within_threshold, [*group_cols, "records"], spread_by=["code"]
    )


def _find_implausible_pairs(
    encoded: DataFrame, frequent_codes: Mapping[int, int], tasks: int
) -> DataFrame:
    """Find each ``code`` whose ``plausibility`` conditional on a ``given`` value is low enough for a conflict."""
    spark = encoded.sparkSession
    max_plausibility = 2**-MIN_CONFLICT_BITS
    rare_rows = (
        _explode_rare_values(encoded, frequent_codes)
        .drop(RECORD_ID)
        .repartition(max(tasks, get_shuffle_partitions(spark)), "given")
    )
    # A minority value has a capped total of at least 2, so given values with very few records cannot meet the threshold.
    with_support = rare_rows.withColumn(
        "holders", count("*").over(Window.partitionBy("given"))
    )
    counts_given_rare = _count_cooccurrences(
        with_support.filter(col("holders") * max_plausibility >= 2)
    )
    scored_given_rare = counts_given_rare.select(
        "*", _plausibility(["given", "place"], lit(1))
    )

    swapped_cols = [
        "code AS given",
        "place AS given_place",
        "given_place AS place",
        "given AS code",
        "records",
    ]
    rare_given_frequent = (
        _count_cooccurrences(rare_rows)
        .selectExpr(*swapped_cols)
        .filter(_is_frequent_sql("given", frequent_codes))
    )
    # Materialize both directions together so that they reuse one shuffle.
    rare_pairs = materialize(
        scored_given_rare.filter(col("plausibility") <= max_plausibility).unionByName(
            rare_given_frequent, True
        )
    )

    field_indices = create_literal_dataframe(
        spark, list(frequent_codes.items()), "code bigint, place int"
    )
    pair_counts = (
        _explode_frequent_pairs(encoded, frequent_codes)
        .groupBy("code_1", "code_2")
        .agg(count("*").alias("records"))
    )
    symmetric_counts = pair_counts.selectExpr(
        "records", "stack(2, code_1, code_2, code_2, code_1) AS (given, code)"
    )
    frequent_pairs = materialize(
        symmetric_counts.join(field_indices, "code").join(
            field_indices.toDF("given", "given_place"), "given"
        )
    )
    counts_given_frequent = (
        rare_pairs.filter("plausibility IS NULL")
        .drop("plausibility")
        .unionByName(frequent_pairs)
    )
    return _add_plausibility(
        counts_given_frequent, ["given", "place"], max_plausibility
    ).unionByName(rare_pairs.dropna())


def train_conflict_model(
    records: DataFrame,
    fields: Sequence[str],
    overrides: Mapping[str, str] | None = None,
) -> ConflictModel:
    """Count all value pairs across ``fields`` and keep the conflicts, scored by their plausibility drop in ``bits``.

    Args:
        overrides: One of :data:`TREATMENTS` for specific fields, such as numeric codes. The rest are inferred.
    """
    overrides = dict(overrides or {})
    if unknown := set(overrides.values()) - set(TREATMENTS):
        raise ValueError(f"unknown treatments: {', '.join(sorted(unknown))}")
    treatments = (
        _infer_field_treatments(
            require_columns(records, overrides, "the registry"), fields
        )
        | overrides
    )
    field_exprs = _build_field_expressions(records, treatments)
    encoded = _encode_records(records, field_exprs)
    cells = (
        encoded.selectExpr("posexplode(cells) AS (place, cell)")
        .select("place", "cell.*")
        .dropna(subset=["code"])
    )
    value_counts = materialize(
        cells.groupBy(*cells.columns).agg(count("*").alias("records"))
    )
    baseline = _add_plausibility(value_counts, ["field"])
    baseline = materialize(
        baseline.selectExpr("code", "field", "value", "plausibility AS usual")
    )

    is_frequent = col("records") * COMMON_ONE_IN > encoded.count()
    frequent_codes = dict(
        value_counts.filter(is_frequent).select("code", "place").collect()
    )
    rare_cell_count = (
        value_counts.filter(~is_frequent).agg(F.sum("records")).first()[0] or 0
    )
    implausible_pairs = materialize(
        _find_implausible_pairs(
            encoded,
            frequent_codes,
            tasks=ceil(rare_cell_count * len(field_exprs) / CELLS_PER_TASK),
        )
    )
    ordered_pairs = lookup(
        implausible_pairs,
        baseline.select("code", "usual"),
        ["code"],
        spread_by=["given"],
    ).selectExpr(
        "*",
        "IF(given_place < place, given, code) AS code_1",
        "IF(given_place < place, code, given) AS code_2",
        "least(given_place, place) AS place_1",
        "greatest(given_place, place) AS place_2",
    )
    conflicts = materialize(
        ordered_pairs.groupBy("code_1", "code_2", "place_1", "place_2", "records")
        .agg(F.max(F.round(log2(col("usual") / col("plausibility")), 6)).alias("bits"))
        .filter(col("bits") >= MIN_CONFLICT_BITS)
    )
    for side, other_side in ((1, 2), (2, 1)):
        code_lookup = baseline.drop("usual").toDF(
            f"code_{side}", f"field_{side}", f"value_{side}"
        )
        conflicts = lookup(
            conflicts, code_lookup, [f"code_{side}"], spread_by=[f"code_{other_side}"]
        )
    return ConflictModel(
        field_exprs,
        materialize(conflicts),
        records,
        encoded,
        treatments,
        frequent_codes,
    )


def _find_record_conflicts(encoded: DataFrame, model: ConflictModel) -> DataFrame:
    """Find the conflicts in each record. A rare value is only paired with fields where it has known conflicts."""
    pair_keys = ["code_1", "code_2"]
    first_is_frequent, second_is_frequent = (
        _is_frequent_sql(code, model.common) for code in pair_keys
    )
    both_frequent = F.expr(f"{first_is_frequent} AND {second_is_frequent}")
    frequent_conflicts = model.clashes.filter(both_frequent)
    rare_conflicts = model.clashes.filter(~both_frequent)
    fields_to_check = rare_conflicts.groupBy(
        F.expr(f"IF({first_is_frequent}, code_2, code_1)").alias("given")
    ).agg(F.expr(f"collect_set(IF({first_is_frequent}, place_1, place_2)) AS places"))
    candidates = lookup(
        _explode_rare_values(encoded, model.common),
        materialize(fields_to_check),
        ["given"],
        spread_by=[RECORD_ID],
    )
    # When both values are rare, only the first emits the pair, to avoid double counting.
    should_emit_pair = (
        f"given_place < place OR {_is_frequent_sql('codes[place]', model.common)}"
    )
    rare_pairs = (
        candidates.withColumn("place", explode("places"))
        .filter(should_emit_pair)
        .selectExpr(
            RECORD_ID,
            "codes[least(given_place, place)] AS code_1",
            "codes[greatest(given_place, place)] AS code_2",
        )
    )
    frequent_matches, rare_matches = (
        lookup(
            record_pairs,
            materialize(conflicts.select(*pair_keys, "bits")),
            pair_keys,
            spread_by=[RECORD_ID],
        )
        for record_pairs, conflicts in (
            (_explode_frequent_pairs(encoded, model.common), frequent_conflicts),
            (materialize(rare_pairs), rare_conflicts),
        )
    )
    return frequent_matches.union(rare_matches)


def rank_records(records: DataFrame, model: ConflictModel) -> DataFrame:
    """Rank all records, most anomalous first. Each includes its strongest conflict, whose bits are its ``score``.

    Ties are broken by ``clash_count`` and then by record id.
    """
    pair_keys = ["code_1", "code_2"]
    conflicts = _find_record_conflicts(
        (
            model.coded
            if records is model.records
            else _encode_records(records, model.values)
        ),
        model,
    )
    top_conflicts = conflicts.groupBy(RECORD_ID).agg(
        F.max(struct("bits", *pair_keys)).alias("top"), count("*").alias("clash_count")
    )
    top_conflicts = materialize(
        top_conflicts.selectExpr(
            RECORD_ID, "top.bits AS score", "clash_count", "top.code_1", "top.code_2"
        )
    )
    decoded = lookup(
        top_conflicts,
        model.clashes.select(*pair_keys, *CONFLICT_COLUMNS),
        pair_keys,
        spread_by=[RECORD_ID],
    ).drop(*pair_keys)
    scored = materialize(
        records.select(RECORD_ID)
        .join(decoded, RECORD_ID, "left")
        .fillna(0, ["score", "clash_count"])
    )
    ranked = number_rows(
        scored, [desc("score"), desc("clash_count"), RECORD_ID], "unusual_rank"
    )
    return ranked.select(RECORD_ID, "unusual_rank", *scored.columns[1:])
