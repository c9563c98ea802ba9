"""Structured Streaming jobs that update tables incrementally as files arrive in a feed folder.

Late data is never dropped, so there are no watermarks. State that a job looks up by key is kept in
Spark's state store. Results, and state that is looked up by time, are kept in change log tables.
"""

from curarium.streaming.alerts import SubjectAlertStream
from curarium.streaming.allocation import AllocationStream
from curarium.streaming.base import StreamJob
from curarium.streaming.catalog import CatalogStream
from curarium.streaming.transfers import ConfirmationStream, CopyStream
from curarium.streaming.uploads import UndefinedValueStream, UpsertStream

__all__ = [
    "AllocationStream",
    "CatalogStream",
    "ConfirmationStream",
    "CopyStream",
    "StreamJob",
    "SubjectAlertStream",
    "UndefinedValueStream",
    "UpsertStream",
]
