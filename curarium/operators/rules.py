"""Mine association rules between field values and find the records that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from curarium.functions.cells import select_field_by_name
from curarium.functions.sql import literal, quote
from curarium.model import RECORD_ID
from curarium.operators.columns import (
    blank_to_null,
    select_columns,
    unpivot_to_cells,
    cast_to_string,
)
from curarium.runtime.scratch import materialize
from curarium.runtime.session import get_shuffle_partitions
from curarium.scaling.skew import lookup

CONDITION_COLUMNS = ("if_field_1", "if_value_1", "if_field_2", "if_value_2")


def _explode_conditions(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of values and condition it meets, with its count in ``_records``.

    A condition is one non-null field value, or a pair of them ordered by field name.
    """
    normalized = blank_to_null(cast_to_string(select_columns(records, fields)))
    value_counts = normalized.groupBy(*map(quote, fields)).agg(
        count("*").alias("_records")
    )
    # There are few combinations, but each explodes into many rows, so repartition them across all tasks.
    rows = value_counts.repartition(get_shuffle_partitions(records.sparkSession))
    terms = [f"{literal(name)}, {quote(name)}" for name in sorted(fields)]
    null_term = "CAST(NULL AS STRING), CAST(NULL AS STRING)"
    conditions = [
        f"{first}, {second}" for first, second in combinations([*terms, null_term], 2)
    ]
    stacked = rows.selectExpr(
        "*",
        f"stack({len(conditions)}, {', '.join(conditions)}) AS ({', '.join(CONDITION_COLUMNS)})",
    )
    return stacked.filter(
        "if_value_1 IS NOT NULL AND (if_field_2 IS NULL OR if_value_2 IS NOT NULL)"
    )


def mine_rules(
    records: DataFrame,
    fields: Sequence[str],
    min_support: float = 0.01,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Mine association rules with one or two conditions on ``fields``, ignoring null and empty cells.

    Args:
        min_support: Minimum fraction of all records that must satisfy a rule.
        min_confidence: Minimum fraction that must satisfy it among the records that meet its conditions
            and have a value in its consequent field. Must exceed 0.5, so only the most frequent value qualifies.
    """
    if not 0.5 < min_confidence <= 1:
        raise ValueError("min_confidence must be above 0.5 and at most 1")
    total = max(records.count(), 1)
    conditions = _explode_conditions(records, fields)
    # A rule's support cannot exceed its condition's, so prune infrequent conditions before the unpivot multiplies them.
    condition_counts = conditions.groupBy(*CONDITION_COLUMNS).agg(
        F.sum("_records").alias("met")
    )
    frequent = materialize(
        condition_counts.filter(col("met") / total >= min_support).drop("met")
    )
    candidates = lookup(
        conditions,
        frequent,
        CONDITION_COLUMNS,
        "left_semi",
        spread_by=fields,
        nulls_match=True,
    )
    consequents = unpivot_to_cells(
        candidates, [*CONDITION_COLUMNS, "_records"], fields, "then_field", "then_value"
    )
    support = col("supporting_records")
    return (
        consequents.dropna(subset=["then_value"])
        .filter("then_field != if_field_1 AND then_field IS DISTINCT FROM if_field_2")
        .groupBy(*CONDITION_COLUMNS, "then_field", "then_value")
        .agg(F.sum("_records").alias("records"))
        .groupBy(*CONDITION_COLUMNS, "then_field")
        .agg(
            max_by("then_value", "records").alias("then_value"),
            F.sum("records").alias("covered_records"),
            F.max("records").alias("supporting_records"),
        )
        .withColumn("confidence", support / col("covered_records"))
        .filter(
            (support / total >= min_support) & (col("confidence") >= min_confidence)
        )
    )


def find_rule_violations(
    records: DataFrame, rules: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per record and violated rule, with the record's actual value in ``found_value``."""
    rule_columns = [*CONDITION_COLUMNS, "then_field", "then_value"]
    conditions = _explode_conditions(records, fields)
    matched = lookup(
        conditions,
        rules.select(rule_columns),
        CONDITION_COLUMNS,
        spread_by=fields,
        nulls_match=True,
    )
    found_value = select_field_by_name("then_field", fields).alias("found_value")
    violations = materialize(
        matched.select(*map(quote, fields), *rule_columns, found_value).filter(
            "found_value != then_value"
        )
    )
    rows = blank_to_null(cast_to_string(select_columns(records, [RECORD_ID, *fields])))
    return lookup(
        rows, violations, fields, spread_by=[RECORD_ID], nulls_match=True
    ).drop(*fields)
