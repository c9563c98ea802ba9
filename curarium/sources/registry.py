"""Readers and writers for the registry and its field dictionary."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curarium.functions.locations import safe_folder_name
from curarium.functions.sql import quote
from curarium.model import GROUP, RECORD_ID
from curarium.operators.columns import (
    require_columns,
    select_columns,
    get_string_columns,
    cast_to_string,
)
from curarium.operators.dictionary import validate_dictionary
from curarium.operators.extract import (
    OWNER,
    Ids,
    normalize_groups,
    fetch_records,
    filter_groups,
)
from curarium.operators.upsert import AUDIT_COLUMNS
from curarium.runtime.filesystem import escape_glob
from curarium.sources.footers import read_footer_stats
from curarium.sources.record_store import RecordStore
from curarium.sources.streamed_registry import read_streamed_registry
from curarium.sources.tables import (
    DataDir,
    data_folders,
    find_table_path,
    read_csv,
    read_file,
    require_table_path,
)
from curarium.sources.versions import Version

REGISTRY_TABLE = "registry_records"
DICTIONARY_TABLE = "field_dictionary"
GROUP_FOLDER = "group_folder"


def read_records(
    spark: SparkSession,
    path: str,
    *,
    groups: Collection[str] | str | None = None,
    keys: Ids | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Read records as strings from a Parquet table or, if the path ends in ``.csv``, from a CSV export.

    Args:
        groups: Access groups to filter by, each of which must own at least one record. If the table is
            partitioned by group, the other partitions are pruned.
        keys: Record ids to filter by. For a small set of ids, row groups that cannot match are skipped.
        fields: Columns to select in addition to the id and the access group.
    """
    raw_df = require_columns(read_file(spark, path), [RECORD_ID, GROUP], "the registry")
    if GROUP_FOLDER in raw_df.columns and (
        requested_groups := normalize_groups(groups)
    ):
        raw_df = raw_df.filter(
            col(GROUP_FOLDER).isin(
                [safe_folder_name(lit(group)) for group in requested_groups]
            )
        )
    records = cast_to_string(raw_df.drop(GROUP_FOLDER, *AUDIT_COLUMNS))
    return fetch_records(filter_groups(records, groups), keys, fields)


def read_record_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the record store's CSV export from a file or folder. Empty fields are read as null."""
    return require_columns(read_csv(spark, path), [RECORD_ID, GROUP], "the export")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the field dictionary from a Parquet table or a CSV file, and validate that it is complete."""
    return validate_dictionary(read_file(spark, path))


def load_registry(
    spark: SparkSession, data_dir: DataDir, groups: Collection[str] | str | None = None
) -> DataFrame:
    """Load the registry from a job's inputs. For a record store or streaming job folder, read the latest state."""
    for folder in data_folders(data_dir):
        if path := find_table_path(spark, folder, REGISTRY_TABLE, ("parquet", "csv")):
            return read_records(spark, path, groups=groups)
        if (store := RecordStore(spark, folder)).exists():
            return filter_groups(store.read(), groups)
        if (streamed_df := read_streamed_registry(spark, folder)) is not None:
            return filter_groups(streamed_df, groups)
    raise FileNotFoundError(f"no table {REGISTRY_TABLE} (parquet or csv) in {data_dir}")


def read_registry_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame | None:
    """Read the registry's footer statistics, or return ``None`` unless it is Parquet in the first data folder."""
    path = find_table_path(spark, data_folders(data_dir)[0], REGISTRY_TABLE)
    if path is None:
        return None
    raw_df = read_file(spark, path)
    return read_footer_stats(
        spark, path, select_columns(raw_df, get_string_columns(raw_df)).schema
    )


def load_dictionary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load the field dictionary from a job's inputs."""
    return read_dictionary(spark, require_table_path(spark, data_dir, DICTIONARY_TABLE))


def _with_group_folder(df: DataFrame, group_col: str = GROUP) -> DataFrame:
    return df.withColumn(GROUP_FOLDER, safe_folder_name(col(group_col)))


def write_by_group(version: Version, name: str, records: DataFrame) -> DataFrame:
    """Write a table partitioned by access group, and return a DataFrame that reads it back.

    Each task writes its own files, so a large group does not bottleneck on one task. The group is
    also stored as a data column, because not every string round-trips through a folder name.
    """
    return version.write(
        name, _with_group_folder(records), partition_by=[GROUP_FOLDER]
    ).drop(GROUP_FOLDER)


def write_group_extracts(
    version: Version, records: DataFrame, index: DataFrame
) -> DataFrame:
    """Write every group's extract in one pass, along with an index of their folders, and return the index.

    Extracts are written as JSON Lines with null fields omitted, so each partition has only its own columns.
    """
    output_df = _with_group_folder(records, OWNER).drop(OWNER)
    output_df.write.partitionBy(GROUP_FOLDER).json(
        f"{version.path}/extracts", ignoreNullFields=True
    )
    return version.write("index", _with_group_folder(index)).drop(GROUP_FOLDER)


def read_group_extract(version: Version, group: str | None) -> DataFrame:
    """Read one group's extract, with its columns in registry order."""
    index_df = version.read("index").filter(col(GROUP).eqNullSafe(group))
    columns = sorted(
        index_df.select("field_position", "field_name", GROUP_FOLDER).collect()
    )
    if not columns:
        raise ValueError(f"there is no extract for the access group {group!r}")
    schema = ", ".join(f"{quote(column.field_name)} string" for column in columns)
    folder = f"{version.path}/extracts/{GROUP_FOLDER}={columns[0][GROUP_FOLDER]}"
    return version.spark.read.schema(schema).json(escape_glob(folder))
