"""Generate an edge-case copy of the sample tables with hot keys, duplicate rows, nulls and unusual strings.

All injected values are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = (
    "",
    "NA",
    "na",
    "0",
    " padded ",
    "Île/été",
    "e\u0301\U0001f9ec",
    'say "no", \\ twice',
    "two\r\nlines\n",
)

# Per table: (columns never set to null or edge-case text, column sets skewed to one value on a third of the rows).
TABLE_KEYS = {
    "registry_records": (
        ["molecular_id"],
        [["subject_id"], ["biospecimen_id"], ["assay_material_id"]],
    ),
    "upload_rows": (
        ["upload_row_id", "batch_id", "submitted_at"],
        [["molecular_id"], ["batch_id", "subject_id"]],
    ),
    "proposed_ids": (["proposal_id"], [["id_type", "proposed_id"]]),
    "id_requests": (["request_id", "requested_at"], [["template_id"]]),
    "copy_requests": (["copy_id"], [["copy_from"], ["copy_to"]]),
    "transfer_manifest": (
        ["transfer_id", "queued_at"],
        [
            ["s3_bucket", "s3_prefix"],
            ["s3_destination_bucket", "s3_destination_prefix"],
        ],
    ),
    "object_listing": (
        ["line_id", "listed_at", "bucket_name", "object_key"],
        [["molecular_id"], ["bucket_name", "object_key"], ["etag", "size_bytes"]],
    ),
    "vocab_definitions": ([], []),
}
TABLES_ALLOWING_DUPLICATES = (
    "upload_rows",
    "id_requests",
    "transfer_manifest",
    "object_listing",
    "vocab_definitions",
)
UNCHANGED_TABLES = (
    "field_dictionary",
    "vocab_documents",
    "stored_objects",
    "inventory_files",
)


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Write edge-case versions of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(seed)
    for name in UNCHANGED_TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    for name, (protected_columns, hot_keys) in TABLE_KEYS.items():
        original = pq.read_table(source_dir / f"{name}.parquet")
        records = list(
            {repr(record): record for record in original.to_pylist()}.values()
        )
        for columns in hot_keys:
            hot_record = dict(
                rng.choice(
                    [
                        record
                        for record in records
                        if all(record[column] for column in columns)
                    ]
                )
            )
            for record in rng.sample(records, len(records) // 3):
                record.update({column: hot_record[column] for column in columns})
        for record in records:
            for field in original.schema:
                if field.name not in protected_columns and rng.random() < 0.03:
                    record[field.name] = (
                        rng.choice([None, *EDGE_CASE_TEXTS])
                        if field.type == pa.string()
                        else None
                    )
        if name in TABLES_ALLOWING_DUPLICATES:
            records += [
                *rng.sample(records, len(records) // 10),
                *[records[0]] * (len(records) // 3),
            ]
        if name == "registry_records":
            records += [
                {**record, "molecular_id": f"again{n}"}
                for n, record in enumerate(rng.choices(records[:9], k=40))
            ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, original.schema),
            target_dir / f"{name}.parquet",
        )
