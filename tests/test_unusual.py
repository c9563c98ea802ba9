import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import log2
from unittest.mock import Mock

import pytest

from curarium.learning import unusual
from tests.support import table


def test_rare_value_pairs_are_materialized_at_most_once(spark, monkeypatch):
    materialize_spy = Mock(wraps=unusual.materialize)
    monkeypatch.setattr(unusual, "materialize", materialize_spy)
    num_subjects = 1500
    trait_exprs = [
        f"string(id DIV 2 % {size}) AS trait_{size}" for size in range(2, 12)
    ]
    records = spark.range(2 * num_subjects).selectExpr(
        "'M' || id AS molecular_id", "'S' || id DIV 2 AS subject", *trait_exprs
    )
    unusual.train_conflict_model(records, records.columns[1:])
    assert sum(
        call.args[0].count() for call in materialize_spy.call_args_list
    ) < 2.5 * num_subjects * len(trait_exprs)


def test_scores_match_brute_force_for_rare_and_common_values(shuffling, monkeypatch):
    monkeypatch.setattr(unusual, "COMMON_ONE_IN", 20)
    rng = random.Random(1)
    cardinalities = {"batch": 60, "kit": 3, "site": 6, "study": 30}

    def make_record():
        cluster = min(rng.randrange(70), 59)
        sampled = {
            field: rng.choices([cluster, rng.randrange(60), None], [90, 5, 5])[0]
            for field in cardinalities
        }
        return {
            field: f"v{value % cardinalities[field]}"
            for field, value in sampled.items()
            if value is not None
        }

    records = {f"M{n}": make_record() for n in range(900)}
    counts = defaultdict(Counter)
    for record in records.values():
        for condition, (field, value) in [
            *permutations(record.items(), 2),
            *[(None, item) for item in record.items()],
        ]:
            counts[condition, field][value] += 1

    def compute_plausibility(condition, field, value):
        value_counts = counts[condition, field]
        return (
            sum(min(count, value_counts[value]) for count in value_counts.values())
            / value_counts.total()
        )

    def score_pair(pair):
        return max(
            round(log2(compute_plausibility(None, *a) / compute_plausibility(b, *a)), 6)
            for a, b in permutations(pair)
        )

    schema = ", ".join(["molecular_id", *cardinalities])
    df = table(
        shuffling,
        schema,
        *[(key, *map(record.get, cardinalities)) for key, record in records.items()],
    )
    ranking = unusual.rank_records(
        df, unusual.train_conflict_model(df, list(cardinalities))
    ).collect()
    assert len(ranking) == len(records)
    assert {(row.field_1, row.field_2) for row in ranking if row.score} <= set(
        combinations(cardinalities, 2)
    )
    for row in ranking:
        conflict_scores = [
            score
            for score in map(
                score_pair, combinations(records[row.molecular_id].items(), 2)
            )
            if score >= 2
        ]
        assert (row.score, row.clash_count) == (
            pytest.approx(max(conflict_scores, default=0)),
            len(conflict_scores),
        )
