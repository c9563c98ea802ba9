import random
from datetime import date

from curarium.operators.pairing import pair_tumors
from tests.support import to_multiset, rows, table

DATES = {
    "2020-02-29": date(2020, 2, 29),
    "3/2/2020": date(2020, 3, 2),
    "03/01/2020": date(2020, 3, 1),
    "2020-03-04": date(2020, 3, 4),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "12/31/9999": date(9999, 12, 31),
}
INVALID_DATES = [
    None,
    "",
    "NA",
    "2021-02-29",
    "2020-3-1",
    "13/1/2020",
    " 2020-03-01",
    "2020-03-01\n",
    "0000-01-01",
    "٢٠٢٠-03-01",
]


def test_tumor_normal_pairing_matches_brute_force(shuffling):
    rng = random.Random(2)
    subjects = ["hot"] * 60 + [f"S{i}" for i in range(120)] + ["", "NA", None]
    choices = [
        subjects,
        ["exome", "exome", "panel", "NA"],
        ["tumor", "normal", "Normal"],
        [*DATES, *DATES, *INVALID_DATES],
    ]
    records = [(f"M{rng.random()}", *map(rng.choice, choices)) for _ in range(1500)]

    expected = []
    for tumor_id, subject, assay, _, tumor_date in (
        record for record in records if record[3] == "tumor"
    ):
        join_key = tuple(
            None if value in ("", "NA") else value for value in (subject, assay)
        )
        normals = [
            record
            for record in records
            if all(join_key) and record[1:4] == (*join_key, "normal")
        ]
        dated_candidates = [
            (abs(DATES[tumor_date] - DATES[r[4]]).days, r[0])
            for r in normals
            if tumor_date in DATES and r[4] in DATES
        ]
        days_apart, normal_id = min(
            dated_candidates,
            default=(None, min((record[0] for record in normals), default=None)),
        )
        expected.append((tumor_id, *join_key, normal_id, days_apart, len(normals)))
    schema = "molecular_id, subject_id, assay_type, tumor_status, collection_date"
    assert rows(pair_tumors(table(shuffling, schema, *records))) == to_multiset(
        *expected
    )
