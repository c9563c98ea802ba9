"""The registry's data model: column names, entity levels and annotation types.

The entity hierarchy is subject, specimen, assay material, dataset. The registry stores one wide,
denormalized record per dataset, so the attributes of the three parent levels are repeated across
records and can conflict.
"""

from __future__ import annotations

from dataclasses import dataclass

RECORD_ID = "molecular_id"
GROUP = "redcap_data_access_group"
SUBJECT_ID = "subject_id"
SPECIMEN_ID = "biospecimen_id"
EXTERNAL_SPECIMEN_ID = "ext_biospecimen_id"
MATERIAL_ID = "assay_material_id"
ENTITY_IDS = (SUBJECT_ID, SPECIMEN_ID, EXTERNAL_SPECIMEN_ID, MATERIAL_ID)

# Naming conventions of the record store.
STATUS_SUFFIX = "_complete"
MEMBERSHIP_PREFIX = "data_is_"
HARMONIZED_FORM_PATTERN = "core"
ID_FORMS = ("core_entry_ids", "core_ids")

# Annotation types for a copy: the supported types, the defaults, and the one that is always included.
ANNOTATION_TYPES = (
    "submission",
    "study",
    "subject",
    "biospecimen",
    "assaymaterial",
    "genomics",
)
DEFAULT_ANNOTATION_TYPES = ("submission", "study")
ID_ANNOTATION_TYPE = "id"

# Metadata columns added to a submitted sheet at ingestion, and the order in which its rows are applied.
UPLOAD_ROW_ID = "upload_row_id"
BATCH_ID = "batch_id"
SUBMITTED_AT = "submitted_at"
UPLOAD_METADATA_COLUMNS = (UPLOAD_ROW_ID, BATCH_ID, SUBMITTED_AT)
UPLOAD_ORDER = (SUBMITTED_AT, UPLOAD_ROW_ID)

# The key columns of a stored object, and the sort order of its rows in the inventory feed.
OBJECT_KEY_COLUMNS = ("bucket_name", "object_key")
LISTING_ORDER = ("listed_at", "line_id")

# The non-tag columns of a transfer manifest.
TRANSFER_ID = "transfer_id"
TRANSFER_METADATA_COLUMNS = (TRANSFER_ID, "queued_at")
TRANSFER_SOURCE = ("s3_bucket", "s3_prefix")
TRANSFER_DESTINATION = ("s3_destination_bucket", "s3_destination_prefix")
TRANSFER_LOCATIONS = (*TRANSFER_SOURCE, *TRANSFER_DESTINATION)


@dataclass(frozen=True)
class Level:
    """An entity type whose attributes are shared by multiple records.

    Attributes:
        key: The column that identifies the entity.
        forms: The entry forms that contain its attributes.
        aliases: Additional id columns that must be consistent within an entity.
        summary_fields: The attributes shown in summaries, regardless of the data dictionary.
        sheet_fields: The attributes included in submitted sheets.
        id_forms: The entry forms that contain the id columns.
    """

    key: str
    forms: tuple[str, ...]
    aliases: tuple[str, ...] = ()
    summary_fields: tuple[str, ...] = ()
    sheet_fields: tuple[str, ...] = ()
    id_forms: tuple[str, ...] = ID_FORMS

    @property
    def foreign_ids(self) -> set[str]:
        """The id columns of other levels, which may differ between an entity's records."""
        return {RECORD_ID, *ENTITY_IDS} - {self.key, *self.aliases}


SUBJECT = Level(
    key=SUBJECT_ID,
    forms=("core_duo", "core_patient", "outcomes"),
    summary_fields=(
        "consent_scope",
        "consent_modifier",
        "sex",
        "birth_region",
        "diagnosis",
        "age_at_diagnosis",
        "outcome",
        "survival_days",
    ),
    sheet_fields=("consent_scope", "sex", "diagnosis", "age_at_diagnosis", "outcome"),
)
SPECIMEN = Level(
    key=SPECIMEN_ID,
    forms=("core_specimen_acquisition", "biomarkersleukemia"),
    aliases=(EXTERNAL_SPECIMEN_ID,),
    summary_fields=(
        "tissue",
        "tumor_status",
        "collection_date",
        "preservation",
        "marker",
        "blast_percent",
        "karyotype_note",
    ),
    sheet_fields=("tissue", "collection_date", "marker"),
)
MATERIAL = Level(
    key=MATERIAL_ID,
    forms=("core_laboratory",),
    summary_fields=("material", "extraction_kit", "concentration"),
    sheet_fields=("material", "extraction_kit"),
)
LEVELS = (SUBJECT, SPECIMEN, MATERIAL)


def resolve_level(level: Level | str) -> Level:
    """Return a :class:`Level` unchanged, or look up a standard level by its id column."""
    if isinstance(level, Level):
        return level
    by_key = {standard.key: standard for standard in LEVELS}
    if level not in by_key:
        raise ValueError(f"unknown level {level!r}; choose one of {', '.join(by_key)}")
    return by_key[level]
