import random
import re

from curarium.operators.duplicates import near_duplicate_records
from curarium.scaling.similarity import find_similar_pairs
from tests import brute_force
from tests.support import to_multiset, get_physical_plan, rows, table


def test_near_duplicates_match_brute_force_on_templated_records(spark):
    rng = random.Random(5)
    fields = [f"f{index}" for index in range(35)]

    def make_random_variant():
        values = dict.fromkeys(fields, "same")
        for name in rng.sample(fields[:6], rng.randint(0, 4)):
            values[name] = rng.choice([None, "", str(rng.randrange(40))])
        return values

    def make_two_field_variant():
        return dict.fromkeys(fields, "other") | {
            name: str(rng.randrange(60)) for name in ("f7", "f20")
        }

    row_values = [
        *[make_random_variant() for _ in range(250)],
        *[make_two_field_variant() for _ in range(120)],
        dict.fromkeys(fields),
    ]
    records = [
        {"molecular_id": f"M{index}", **record}
        for index, record in enumerate(row_values)
    ]
    df = table(
        spark, ", ".join(records[0]), *[tuple(record.values()) for record in records]
    )
    assert rows(near_duplicate_records(df, fields)) == brute_force.similar_pairs(
        records, fields, 0.9, 10
    )


def test_full_rows_are_not_broadcast_despite_small_size_estimate(spark):
    cells_by_id = {"A": "abcdefghij", "B": "abcdefghix", "C": "klmnopqrst"}
    df = table(
        spark,
        "id, cells array<string>",
        *[(key, list(letters)) for key, letters in cells_by_id.items()],
    )
    pairs = find_similar_pairs(df, 10, 0.8)
    assert not re.search("BroadcastHashJoin .*Inner", get_physical_plan(pairs))
    assert rows(pairs) == to_multiset(("A", "B", 9 / 11))
