"""Expressions for storage locations: object URIs and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, when


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    """Build the ``s3://`` URI of an object."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def safe_folder_name(label: Column) -> Column:
    """Map a label to a unique folder name that is valid on every file system.

    Simple lowercase labels are used as is. Other labels could be too long, or collide on case- or
    accent-insensitive file systems, so they are replaced by their SHA-256 digest. Null and empty
    labels both map to ``no.name``.
    """
    return (
        when(label.rlike(r"\A[a-z][a-z0-9_-]{0,63}\z"), label)
        .when(label != "", concat(lit("sha256."), sha2(label, 256)))
        .otherwise("no.name")
    )
