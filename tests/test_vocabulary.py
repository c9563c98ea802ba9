import json
import random

import pytest

from curarium import (
    merge_definitions,
    read_definitions,
    undefined_annotations,
    unused_annotations,
)
from curarium.operators.corrections import suggest_corrections
from curarium.operators.vocabulary import DEFINITION_COLUMNS
from curarium.sources.definitions import parse_documents
from tests import brute_force
from tests.support import to_multiset, get_physical_plan, rows, table

DEFINITION_SCHEMA = (
    "annotation, annotation_description, category, value_type, annotation_value"
)


@pytest.fixture(scope="module")
def definitions(spark):
    return table(
        spark,
        DEFINITION_SCHEMA,
        ("tissue", "Tissue", "Specimen", "categorical", "blood"),
        ("tissue", "Tissue", "Specimen", "categorical", "NA"),
        ("marker", "", "Specimen", "text", None),
        ("marker", None, "Specimen", "text", None),
        ("retired", "Gone", "Subject", "text", None),
        (None, "Nameless", "Subject", "text", None),
        ("aligner", "Tool", "Bioinformatics", "text", None),
        ("loose", "No category", "NA", "text", None),
    )


@pytest.fixture(scope="module")
def records(spark):
    schema = "tissue, marker, never_filled, data_is_public"
    return table(
        spark,
        schema,
        *[(tissue, "mk", None, "1") for tissue in ("blood", "Blood", "NA", "", None)]
    )


def documents(spark, annotations_json, values_json):
    return table(
        spark,
        "file_name, file_text",
        ("annotations.json", annotations_json),
        ("values.json", values_json),
    )


def test_undefined_values_and_fields_are_each_listed_once(records, definitions):
    assert rows(
        undefined_annotations(records, definitions),
        "annotation",
        "annotation_value",
        "category",
    ) == to_multiset(
        ("tissue", "Blood", "Specimen"),
        ("tissue", "NA", "Specimen"),
        ("marker", "", "Specimen"),
        ("never_filled", "", None),
    )


def test_unused_annotations_are_found_from_column_names_without_join(
    records, definitions
):
    unused_df = unused_annotations(records, definitions)
    assert rows(unused_df, "annotation") == to_multiset(("retired",), (None,))
    assert "Join" not in get_physical_plan(unused_df)


def test_merge_joins_null_keys_and_gives_ties_equal_rank(spark):
    annotations = [
        {"annotation": "b", "category": "A"},
        {"category": "NA", "extra": {"deep": [1]}},
        {"annotation": "z"},
    ]
    values = [{"annotation": "b", "annotation_value": "x"}] * 2 + [
        {"annotation_value": ""},
        {"annotation": "orphan"},
    ]
    parsed_dfs = parse_documents(
        documents(spark, json.dumps(annotations, indent=2), json.dumps(values))
    )
    merged_df = merge_definitions(*parsed_dfs).select(
        "category", "annotation", "annotation_value", "sort_rank"
    )
    assert list(map(tuple, merged_df.collect())) == [
        ("A", "b", "x", 1),
        ("A", "b", "x", 1),
        ("NA", None, "", 3),
        (None, "orphan", None, 4),
        (None, "z", None, 5),
    ]


# These documents are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "broken",
    ["", '[{"annotation": "a"}', '{"annotation": "a"}', "[1, 2]", "[] and more"],
)
def test_malformed_document_is_rejected(spark, broken):
    with pytest.raises(ValueError, match=r"cannot be parsed: values\.json"):
        parse_documents(documents(spark, "[]", broken))


def test_missing_document_raises_error(spark):
    with pytest.raises(ValueError, match=r"annotations\.json"):
        parse_documents(table(spark, "file_name, file_text", ("values.json", "[]")))


def test_definitions_are_read_from_json_directory(spark, tmp_path):
    (tmp_path / "annotations.json").write_text(
        '[\n{"annotation": "sex", "value_type": "categorical"}\n]'
    )
    (tmp_path / "values.json").write_text(
        '[\n{"annotation": "sex", "annotation_value": "male"}\n]'
    )
    actual = rows(
        read_definitions(spark, str(tmp_path)),
        "annotation",
        "value_type",
        "annotation_value",
    )
    assert actual == to_multiset(("sex", "categorical", "male"))


def test_csv_definitions_are_matched_by_header_name(spark, tmp_path):
    path = tmp_path / "definitions.csv"
    path.write_text(
        ",".join(reversed(DEFINITION_COLUMNS))
        + '\n,,,,"",NA,text, c ,"two\nlines, ""quoted"" \\",a\n'
    )
    assert rows(read_definitions(spark, str(path))) == to_multiset(
        ("a", 'two\nlines, "quoted" \\', " c ", "text", *[None] * 6)
    )

    path.write_text(",".join(DEFINITION_COLUMNS[:-1]) + "\n")
    with pytest.raises(ValueError, match="lacks required columns: disease_specific"):
        read_definitions(spark, str(path))


@pytest.mark.parametrize("max_edits", [1, 2])
def test_segment_matching_finds_nearest_value_among_similar_candidates(
    spark, max_edits
):
    rng = random.Random(max_edits)

    def generate_words(count):
        return {
            "".join(rng.choices("abcAÉé \U0001f9ec", k=rng.randint(1, 7)))
            for _ in range(count)
        }

    allowed = generate_words(60)
    observed = generate_words(600)
    definitions = table(
        spark,
        DEFINITION_SCHEMA,
        *[("word", None, None, "categorical", value) for value in allowed]
    )
    suggestions_df = suggest_corrections(
        table(spark, "word", *[(value,) for value in observed]), definitions, max_edits
    )
    expected = [
        ("word", value, 1, *brute_force.nearest_value(value, allowed, max_edits))
        for value in observed - allowed
    ]
    assert rows(suggestions_df) == to_multiset(*expected)
