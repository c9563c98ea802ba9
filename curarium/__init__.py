"""Curarium: Spark tools for curating a registry of molecular datasets and their associated files.

This module exports the commonly used readers and operators. End-to-end jobs are in :mod:`curarium.plans`.
"""

import sys

from pyspark import cloudpickle

from curarium.model import Level
from curarium.operators.columns import blank_to_null, null_to_blank
from curarium.operators.consistency import find_frame_conflicts, find_record_conflicts
from curarium.operators.copies import copy_annotations
from curarium.operators.dictionary import list_fields, select_fields
from curarium.operators.extract import extract_records, filter_groups
from curarium.operators.identifiers import allocate_ids, available_ids, stub_records
from curarium.operators.pruning import drop_empty_columns, drop_trash_columns
from curarium.operators.transfers import plan_transfers
from curarium.operators.uploads import validate_upload
from curarium.operators.upsert import apply_cell_changes, upsert_records
from curarium.operators.vocabulary import (
    merge_definitions,
    undefined_annotations,
    unused_annotations,
    used_values,
)
from curarium.runtime.session import build_session
from curarium.sources.definitions import read_definitions
from curarium.sources.delivery import copy_and_tag
from curarium.sources.inventories import read_object_listing, read_object_summary
from curarium.sources.object_store import ObjectStore
from curarium.sources.record_store import RecordStore
from curarium.sources.registry import read_dictionary, read_records
from curarium.sources.typed_inventories import read_typed_inventory
from curarium.sources.versions import ConflictError, latest_version, publish

__all__ = [
    "ConflictError",
    "Level",
    "ObjectStore",
    "RecordStore",
    "allocate_ids",
    "apply_cell_changes",
    "available_ids",
    "blank_to_null",
    "build_session",
    "copy_and_tag",
    "copy_annotations",
    "drop_empty_columns",
    "drop_trash_columns",
    "extract_records",
    "filter_groups",
    "find_frame_conflicts",
    "find_record_conflicts",
    "latest_version",
    "list_fields",
    "merge_definitions",
    "null_to_blank",
    "plan_transfers",
    "publish",
    "read_definitions",
    "read_dictionary",
    "read_object_listing",
    "read_object_summary",
    "read_records",
    "read_typed_inventory",
    "select_fields",
    "stub_records",
    "undefined_annotations",
    "unused_annotations",
    "upsert_records",
    "used_values",
    "validate_upload",
]

# Pickle by value so that the few Python functions used in tasks run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
