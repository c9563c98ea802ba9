"""Record history: aggregate uploads into monthly patches and look up records as of a point in time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, year

from curarium.functions import sql
from curarium.functions.cells import utc_date
from curarium.functions.sql import literal, quote
from curarium.model import RECORD_ID, SUBMITTED_AT
from curarium.operators.uploads import wrap_cells_with_order
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup

MONTH = "_month"


def utc_month(timestamp_column: str) -> Column:
    """Return a timestamp's UTC calendar month as the number of months since January of year 0."""
    date = utc_date(timestamp_column)
    return year(date) * 12 + F.month(date) - 1


def format_month(month: int) -> str:
    """Format a month index from :func:`utc_month` as ``YYYY-MM``."""
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def build_monthly_patches(uploads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest populated value of each field per record and ``_month``."""
    grouped_uploads = wrap_cells_with_order(uploads, fields).groupBy(
        RECORD_ID, utc_month(SUBMITTED_AT).alias(MONTH)
    )
    latest_values = [F.max(quote(name))["value"].alias(name) for name in fields]
    return grouped_uploads.agg(
        F.max(SUBMITTED_AT).alias(SUBMITTED_AT), *latest_values
    ).drop(SUBMITTED_AT)


def version_as_of(
    timestamp_column: str, versions_by_month: Mapping[int, int]
) -> Column:
    """Return the version of the latest month that had ended by the timestamp, or 0 if there is none."""
    month = utc_month(timestamp_column)
    return coalesce(
        *(
            when(month > version_month, versions_by_month[version_month])
            for version_month in sorted(versions_by_month, reverse=True)
        ),
        lit(0),
    )


def join_records_as_of(
    requests: DataFrame,
    history: DataFrame,
    as_of_column: str,
    version_column: str,
    fields: Sequence[str],
) -> DataFrame:
    """Join each request to its record's ``fields`` as of the requested version, and list what has changed since.

    ``record_version`` is the last version to change the record up to that point, and ``changed_fields``
    lists the columns that differ in its latest state. All added columns are null if the record did not exist yet.

    Args:
        requests: Rows with a record id, which may be heavily skewed, and a version in ``as_of_column``.
        history: Every state of those records, with the version that wrote it in ``version_column``.
    """
    columns = history.drop(RECORD_ID, version_column).columns
    states_df = history.select(
        RECORD_ID,
        version_column,
        struct(version_column, *map(quote, columns)).alias("state"),
    )
    # A record has at most one state per version, so this join is not skewed.
    state_pairs_df = (
        requests.select(RECORD_ID, as_of_column)
        .distinct()
        .join(states_df, RECORD_ID)
        .groupBy(RECORD_ID, as_of_column)
        .agg(
            max_by(
                "state",
                when(col(version_column) <= col(as_of_column), col(version_column)),
            ).alias("earlier"),
            max_by("state", version_column).alias("final"),
        )
    )
    changed_field_exprs = (
        f"IF(earlier.{quote(name)} <=> final.{quote(name)}, NULL, {literal(name)})"
        for name in columns
    )
    snapshots_df = state_pairs_df.filter("earlier IS NOT NULL").selectExpr(
        RECORD_ID,
        as_of_column,
        f"earlier.{version_column} AS record_version",
        *(f"earlier.{quote(name)}" for name in fields),
        f"concat_ws(',', {sql.array(changed_field_exprs, 'string')}) AS changed_fields",
    )
    return lookup(
        requests,
        materialize(snapshots_df),
        [RECORD_ID, as_of_column],
        "left",
        spread_by=requests.columns,
    )
