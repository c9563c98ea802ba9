from collections import defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

from curarium.llm import prefixes
from tests.llm.support import random_words
from tests.support import get_physical_plan, rows, table


def test_near_duplicates_share_a_bucket_when_only_prefixes_are_exploded(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=prefixes.materialize)
    monkeypatch.setattr(prefixes, "materialize", materialize_spy)
    rng = Random(2)
    base_words = random_words(rng, 100)
    variants = [
        [f"edit{n}" if rng.random() < 0.03 else word for word in base_words]
        for n in range(200)
    ]
    texts_df = table(
        spark, "id bigint, payload", *enumerate(map(" ".join, variants))
    ).repartition(3)
    buckets = defaultdict(set)
    early_buckets = defaultdict(set)
    for bucket, text_id, is_early in rows(
        prefixes.assign_prefix_buckets(texts_df, 2, 80)
    ):
        buckets[text_id].add(bucket)
        if is_early:
            early_buckets[text_id].add(bucket)

    assert not any(
        "inline(holders" in get_physical_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )
    assert max(map(len, buckets.values())) <= 20
    shingle_sets = enumerate(set(pairwise(variant)) for variant in variants)
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(shingle_sets, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert len(similar_pairs) > 1000
    assert all(
        early_buckets[m] & buckets[n] or early_buckets[n] & buckets[m]
        for m, n in similar_pairs
    )
