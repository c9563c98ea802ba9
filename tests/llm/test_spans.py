import re
from random import Random

from pyspark.sql.functions import col

from curarium.llm.spans import replace_spans
from curarium.runtime.session import create_literal_dataframe
from tests.support import to_multiset, rows


def test_replace_spans_merges_overlapping_adjacent_and_nested_spans(spark):
    rng, cases, expected = Random(1), [], []
    for length in [1, 5, 20, 20, 20, 1023, 1024, 1025, 2048, 5000] * 10:
        text = "".join(rng.choices("a\né\U0001f9ec", k=length))
        starts = [rng.randrange(length) for _ in range(rng.randrange(6))]
        spans = [
            {"start": start, "end": min(start + rng.choice([1, 3, 1100]), length)}
            for start in starts
        ]
        covered = {
            position for span in spans for position in range(span["start"], span["end"])
        }
        cases.append((text, spans))
        expected.append(
            (
                re.sub(
                    "#+",
                    "$1",
                    "".join(
                        "#" if n in covered else char for n, char in enumerate(text)
                    ),
                ),
            )
        )
    df = create_literal_dataframe(
        spark, cases, "text string, spans array<struct<start: int, end: int>>"
    )
    assert rows(
        df.select(replace_spans(col("text"), col("spans"), "$1"))
    ) == to_multiset(*expected)
