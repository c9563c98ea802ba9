from unittest.mock import Mock

from curarium.learning import blocking
from tests.support import rows


def test_small_block_members_are_materialized_without_remaining_values(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=blocking.materialize)
    monkeypatch.setattr(blocking, "materialize", materialize_spy)
    trait_template = (
        "'f{0}', struct(8D AS bits, 'f{0}' AS field_name, string(id DIV 2) AS value)"
    )
    holder_exprs = [f"'S' || id AS {prefix}_holder" for prefix in ("first", "last")]
    traits_expr = f"map({', '.join(map(trait_template.format, range(6)))}) AS traits"
    profiles_df = spark.range(200).selectExpr(
        "id AS profile", "id AS number", traits_expr, *holder_exprs
    )
    members_df = blocking.assign_blocks(profiles_df, min_bits=16)
    assert (
        sum(
            call.args[0].count()
            for call in materialize_spy.call_args_list
            if "rest" in call.args[0].columns
        )
        <= 200
    )
    assert list(rows(members_df, "block").values()) == [2] * 500
