from curarium.operators.consent import find_consent_conflicts, trace_withdrawals
from tests.support import RECORD_KEY, to_multiset, rows, table


def test_consent_conflicts_ignore_typos_and_prioritize_withdrawal(spark):
    consents = {
        "S1": [
            "withdrawn",
            "disease",
            "disease",
            *[" general", "generl", "GENERAL"] * 3,
        ],
        "S2": ["NA", "", None, "general\xa0", "egneral"],
        "S3": ["healh", "Disease "],
        "S4": ["unknown"],
        "S5": ["nonprofit", "disease", "?"],
        "": ["withdrawn"],
    }
    public_rows = [
        (f"M{subject}", "elm", subject, "general", "1") for subject in consents
    ]
    private_rows = [
        (f"{s}.{n}", "oak", s, consent, "0")
        for s, scopes in consents.items()
        for n, consent in enumerate(scopes)
    ]
    records = table(
        spark,
        f"{RECORD_KEY}, subject_id, consent_scope, data_is_public",
        *public_rows,
        *private_rows,
    )
    assert rows(
        find_consent_conflicts(records, ["general", "nonprofit"])
    ) == to_multiset(
        ("MS1", "elm", "S1", "withdrawn", 3, 0, "withdrawn"),
        ("MS3", "elm", "S3", "disease", 2, 0, "narrower"),
        ("MS4", "elm", "S4", None, 0, 1, "unreadable"),
        ("MS5", "elm", "S5", "nonprofit", 2, 1, "narrower"),
    )


def test_withdrawal_propagates_to_records_uploads_transfers_objects_and_copies(
    shuffling,
):
    consent_schema = "molecular_id, subject_id, consent_scope"
    records = [
        ("M1", "S2", " Withdrawn "),
        ("M2", "S2", "general"),
        ("M3", "S3", "withdrawn\xa0"),
        ("M4", "NA", "withdrawn"),
    ]
    uploads = [
        (1, "M9", "S1", "withdrawn"),
        (2, "M2", "S1", None),
        (3, "M1", "S3", None),
        (4, "", "S2", None),
        (5, "M3", "S3", ""),
    ]
    listing_rows = [
        (1, "a", "old", "M1", "e1", 5),
        (2, "a", "old", "M3", "e2", 5),
        (3, "b", "copy", "M3", "e1", 5),
        (4, "b", "other size", "M3", "e1", 6),
        (5, "a", "tagged copy", "M2", "e1", 5),
        (6, "a", "empty", "M9", "e0", 0),
        (7, "b", "also empty", None, "e0", 0),
        (8, "b", "later content", None, "e2", 5),
    ]
    result = trace_withdrawals(
        table(shuffling, consent_schema, *records),
        table(
            shuffling, f"upload_row_id bigint, {consent_schema}", *uploads, uploads[0]
        ),
        table(
            shuffling,
            "transfer_id bigint, molecular_id",
            (7, "M9"),
            (7, "M9"),
            (8, "M3"),
            (9, ""),
        ),
        table(
            shuffling,
            "line_id bigint, bucket_name, object_key, molecular_id, etag, size_bytes bigint",
            *listing_rows,
        ),
    )
    assert rows(result.holds) == to_multiset(
        ("record", None, "M1", "S2"),
        ("record", None, "M2", "S1"),
        *[
            ("upload", None, row_id, subject)
            for row_id, subject in (("1", "S1"), ("2", "S1"), ("3", "S2"), ("4", "S2"))
        ],
        ("transfer", None, "7", "S1"),
        ("object", "a", "old", "S2"),
        ("object", "a", "tagged copy", "S1"),
        ("object", "a", "empty", "S1"),
        ("copy", "b", "copy", "S1"),
    )
    assert rows(result.without_subject) == to_multiset((None, "M4"))
