from unittest.mock import Mock

from curarium.learning import linkage
from tests.support import to_multiset, rows, table

FIELDS = [f"field_{n}" for n in range(6)]


def test_subjects_stay_in_wide_format_and_conflicts_resolve_to_most_frequent_value(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=linkage.materialize)
    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    # Synthetic patient data. Each duplicate subject's records disagree on the first field.
    subjects = {f"S{n:03d}": [f"{i}:{n}" for i in range(6)] for n in range(200)}
    first_field_values = {
        "S001": ["0:1", " 0:1", "!", None, None, ""],
        "S002": ["0:2", "~"],
        "S003": ["0:3", "~3", "~3"],
    }
    records = [(key, key, key, *values) for key, values in subjects.items()]
    for key, values in first_field_values.items():
        records += [
            (f"T{key}.{n}", f"T{key}", f"T{key}", value, *subjects[key][1:])
            for n, value in enumerate(values)
        ]
    df = table(
        spark,
        ", ".join(["molecular_id", "subject_id", "biospecimen_id", *FIELDS]),
        *records,
    )

    links_df = linkage.link_subjects(df, FIELDS).links
    assert rows(
        links_df, "subject_id", "duplicate_of", "differing_fields"
    ) == to_multiset(
        ("TS001", "S001", ""), ("TS002", "S002", ""), ("TS003", "S003", "field_0")
    )
    subject_dfs = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if "subject_id" in call.args[0].columns
    ]
    # The duplicate subjects have three, two and two distinct combinations of field values.
    assert max(subject_df.count() for subject_df in subject_dfs) == len(subjects) + 7
