import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from curarium.learning import blocking
from curarium.learning.labels import (
    ASSAY_TYPE,
    classify,
    held_out_accuracy,
    train_classifier,
)
from curarium.learning.linkage import PERSON_FIELDS, SPECIMEN_FIELDS, link_subjects
from curarium.learning.unusual import train_conflict_model, rank_records
from curarium.scaling import skew
from tests.support import to_multiset, rows, table


@pytest.mark.parametrize(
    ("role", "expected"), [("train", ("only", 1.0)), ("test", (None, None))]
)
def test_classifier_handles_single_class_and_empty_training_set(spark, role, expected):
    examples_df = table(
        spark,
        "label, row_role, colour",
        ("only", role, "red"),
        (None, "unlabelled", None),
    )
    model = train_classifier(examples_df, "label", {"colour": "colour"})
    assert rows(classify(examples_df, model, [], "guess")) == to_multiset(
        expected, expected
    )


def test_classifier_learns_pairwise_feature_interactions(spark):
    rng = random.Random(9)
    label_by_pair = {
        (f"m{a}", f"p{b}"): rng.choice("uvwxyz") for a in range(40) for b in range(40)
    }
    roles = ["train"] * 4 + ["test"]
    records = [
        (label, role, *pair, None, None, None)
        for pair, label in label_by_pair.items()
        for role in roles
    ]
    schema = (
        "label, row_role, material, platform, extraction_kit, read_layout, read_length"
    )
    examples_df = table(spark, schema, *records)
    model = train_classifier(examples_df, "label", ASSAY_TYPE.features)
    predictions_df = classify(examples_df, model, ["label", "row_role"], "guess")
    assert held_out_accuracy(predictions_df, "label", "guess").first().accuracy >= 0.97


def test_injected_conflicts_rank_first_and_rare_or_missing_values_are_not_flagged(
    spark,
):
    rng = random.Random(4)
    valid_pairs = [rng.choice([("dna", "kit_d"), ("rna", "kit_r")]) for _ in range(600)]
    records = [
        (f"usual{n}", *pair, rng.choice(["female", "male"]))
        for n, pair in enumerate(valid_pairs)
    ]
    records += [
        ("odd1", "dna", "kit_r", "male"),
        ("odd2", "rna", "kit_d", None),
        ("typo", "dan", "kit_d", ""),
    ]
    df = table(spark, "molecular_id, material, kit, sex", *records)

    ranking = (
        rank_records(df, train_conflict_model(df, ["material", "kit", "sex"]))
        .orderBy("unusual_rank")
        .collect()
    )
    assert [row.unusual_rank for row in ranking] == list(range(1, len(records) + 1))
    assert {
        (row.molecular_id, row.value_1, row.value_2) for row in ranking if row.score > 0
    } == {
        ("odd1", "kit_r", "dna"),
        ("odd2", "kit_d", "rna"),
    }
    assert {row.molecular_id for row in ranking[:2]} == {"odd1", "odd2"}


def test_conflicts_rank_first_with_high_cardinality_rare_and_numeric_values(spark):
    rng = random.Random(5)

    def make_valid_record():
        study = rng.randrange(500)
        site = rng.randrange(17)
        diagnosis = rng.choice(["childhood", "adult"])
        age = (
            rng.randrange(1, 18) if diagnosis == "childhood" else rng.randrange(30, 90)
        )
        assay = "rare" if rng.random() < 0.003 else rng.choice(["exome", "panel"])
        metadata = {
            "study": f"s{study}",
            "submitter": f"u{study}",
            "site": f"t{site}",
            "freezer": f"f{site}",
        }
        return metadata | {
            "diagnosis": diagnosis,
            "age": str(age),
            "assay": assay,
            "platform": f"for_{assay}",
        }

    conflicts = {
        ("study", "submitter"): ("s7", "u8"),
        ("site", "freezer"): ("t1", "f2"),
        ("diagnosis", "age"): ("childhood", "81"),
        ("assay", "platform"): ("rare", "for_exome"),
    }
    records = {f"M{n}": make_valid_record() for n in range(15_000)}
    records |= {
        fields[0]: make_valid_record() | dict(zip(fields, values, strict=True))
        for fields, values in conflicts.items()
    }
    fields = [*make_valid_record(), "note"]
    data = [
        (key, *record.values(), f"note on {key}") for key, record in records.items()
    ]
    df = table(spark, ", ".join(["molecular_id", *fields]), *data)

    top_df = rank_records(df, train_conflict_model(df, fields)).filter(
        f"unusual_rank <= {len(conflicts)}"
    )
    assert rows(top_df, "molecular_id", "field_1", "field_2") == to_multiset(
        *[(pair[0], *sorted(pair)) for pair in conflicts]
    )


def test_conflict_model_scores_unseen_records(spark):
    schema = "molecular_id, material, kit"
    valid_records = [
        (f"M{n}", *pair)
        for n, pair in enumerate([("dna", "kit_d"), ("rna", "kit_r")] * 200)
    ]
    model = train_conflict_model(
        table(spark, schema, *valid_records, ("odd", "dna", "kit_r")),
        ["material", "kit"],
    )
    ranking_df = rank_records(
        table(spark, schema, ("fine", "dna", "kit_d"), ("wrong", "dna", "kit_r")), model
    )
    assert rows(
        ranking_df, "molecular_id", "unusual_rank", "clash_count"
    ) == to_multiset(("wrong", 1, 1), ("fine", 2, 0))


def test_inferred_field_treatments_are_reported_and_can_be_overridden(spark):
    records = [
        (f"M{n}", str(n % 40), f"site{n % 40}", f"note {n}") for n in range(2000)
    ]
    df = table(
        spark, "molecular_id, code, site, note", *records, ("odd", "0", "site1", None)
    )
    fields = ["code", "site", "note"]
    assert train_conflict_model(df, fields).treatments == {
        "code": "numbers",
        "site": "categories",
        "note": "left_out",
    }
    categorical_model = train_conflict_model(df, fields, {"code": "categories"})
    assert rows(categorical_model.clashes, "value_1", "value_2") == to_multiset(
        ("0", "site1")
    )


def test_records_without_frequent_values_score_zero(spark):
    df = table(spark, "molecular_id, note", ("M1", "a"), ("M2", None))
    assert rows(
        rank_records(df, train_conflict_model(df, ["note"])), "score", "field_1"
    ) == to_multiset((0.0, None), (0.0, None))


def test_links_duplicate_enrolments_but_not_placeholder_only_subjects(spark):
    # Synthetic patient data.
    rng = random.Random(6)
    cardinalities = (2, 5, 6, 80, 4, 3000, 5, 4)
    subjects = {
        f"S{n:04d}": [str(rng.randrange(cardinality)) for cardinality in cardinalities]
        for n in range(600)
    }
    duplicates = {f"T{n:04d}": f"S{n:04d}" for n in range(20)}
    for duplicate_id, original_id in duplicates.items():
        subjects[duplicate_id] = [
            f" {value}" for value in subjects[original_id][:-2]
        ] + ["another tissue", None]
    subjects |= {f"P{n:04d}": ["unknown"] * len(cardinalities) for n in range(300)}
    subjects |= {f"F{n}": ["not collected"] * len(cardinalities) for n in range(8)}
    records = [
        (f"{key}.{n}", key, f"B{key}.{n}", *values)
        for key, values in subjects.items()
        for n in range(3)
    ]

    fields = "sex, birth_region, diagnosis, age_at_diagnosis, outcome, survival_days, tissue, marker"
    result = link_subjects(
        table(spark, f"molecular_id, subject_id, biospecimen_id, {fields}", *records)
    )
    assert rows(result.links, "subject_id", "duplicate_of") == to_multiset(
        *duplicates.items()
    )
    assert (
        min(result.rates, key=lambda rate: rate.strangers).field_name == "survival_days"
    )


def test_finds_true_match_among_candidates_with_identical_blocking_keys(spark):
    # Synthetic patient data. Four subjects agree on the rare values, but only B and C also agree on the common ones.
    rng = random.Random(3)
    fields = [f"rare_{n}" for n in range(6)] + [f"common_{n}" for n in range(12)]
    subjects = {f"S{n}": [f"r{n}"] * 6 + rng.choices("xyz", k=12) for n in range(300)}
    subjects |= {
        subject: ["shared"] * 6 + [common] * 12
        for subject, common in zip("ABCD", "xyyz", strict=True)
    }
    records = [
        (f"{key}.{n}", key, f"B{key}.{n}", *values)
        for key, values in subjects.items()
        for n in range(2)
    ]
    df = table(
        spark,
        ", ".join(["molecular_id", "subject_id", "biospecimen_id", *fields]),
        *records,
    )
    assert rows(
        link_subjects(df, fields).links, "subject_id", "duplicate_of"
    ) == to_multiset(("C", "B"))


def link_unrelated_subjects(spark, subjects):
    # Synthetic patient data. Each subject has six rare values and twelve common ones.
    rng = random.Random(3)
    fields = [f"rare_{n}" for n in range(6)] + [f"common_{n}" for n in range(12)]
    subjects = subjects | {
        f"S{n}": [f"r{n}"] * 6 + rng.choices("uvwxyz", k=12) for n in range(600)
    }
    records = [
        (f"{key}.{n}", key, f"B{key}.{n}", *values)
        for key, values in subjects.items()
        for n in range(2)
    ]
    df = table(
        spark,
        ", ".join(["molecular_id", "subject_id", "biospecimen_id", *fields]),
        *records,
    )
    return link_subjects(df, fields).links


def test_finds_links_regardless_of_block_size(shuffling, monkeypatch):
    # Synthetic patient data: one patient enrolled 40 times, one six times with a typo each, and one twice
    # alongside four non-matches with the same rare values. Eight other subjects have only placeholders.
    monkeypatch.setattr(skew, "TILE_ROWS", 3)
    subjects = {f"E{n:02d}": ["often"] * 6 + [*"uvwxyz"] * 2 for n in range(40)}
    subjects |= {
        f"T{n}": ["typo" if k == n else "retyped" for k in range(6)] + [*"zyxwvu"] * 2
        for n in range(6)
    }
    subjects |= {
        f"L{n}": ["shared"] * 6 + [common] * 12 for n, common in enumerate("uvyywx")
    }
    subjects |= {f"P{n}": ["Unknown"] * 18 for n in range(8)}
    expected = [
        *[(f"E{n:02d}", "E00") for n in range(1, 40)],
        *[(f"T{n}", "T0") for n in range(1, 6)],
        ("L3", "L2"),
    ]
    links_df = link_unrelated_subjects(shuffling, subjects).selectExpr(
        "subject_id", "duplicate_of", "probability > 0.99"
    )
    assert rows(links_df) == to_multiset(*[(*link, True) for link in expected])


def test_match_probability_is_split_only_between_tied_candidates(spark):
    # Synthetic patient data. D matches A and B equally well, and C less well.
    subjects = {
        subject: ["shared"] * 4 + [subject] * 2 + [common] * 12
        for subject, common in ("Ax", "By")
    }
    subjects |= {
        "C": ["shared"] * 3 + ["C"] * 3 + ["z"] * 12,
        "D": ["shared"] * 4 + [None] * 14,
    }
    (link,) = link_unrelated_subjects(spark, subjects).collect()
    assert (link.subject_id, link.duplicate_of, link.probability) == (
        "D",
        "A",
        pytest.approx(0.5, abs=0.01),
    )


@pytest.mark.parametrize("size", [1_500, 15_000])
def test_precision_and_recall_on_noisy_duplicates_hold_across_dataset_sizes(
    spark, size
):
    # Synthetic patient data. Each field is sampled uniformly with the cardinality given below.
    rng = random.Random(size)
    person_cardinalities = (3, 3, 2, 5, 6, 80, 4, 3000)
    specimen_cardinalities = (6, 3, 2000, 3, 5, 100, 2)

    def sample_values(cardinalities):
        return [str(rng.randrange(cardinality)) for cardinality in cardinalities]

    def make_specimen():
        return [*sample_values(specimen_cardinalities), None]

    def add_noise(values):
        return [
            (
                rng.choices([value, None, f"typo{rng.random()}"], [94, 3, 3])[0]
                if value
                else None
            )
            for value in values
        ]

    subjects = {
        f"S{n:05d}": (
            sample_values(person_cardinalities),
            [make_specimen() for _ in range(1 + n % 2)],
        )
        for n in range(size)
    }
    duplicates = {f"T{n:05d}": f"S{n:05d}" for n in range(size // 25)}
    for duplicate_id, original_id in duplicates.items():
        person, specimens = subjects[original_id]
        subjects[duplicate_id] = (
            add_noise(person),
            [add_noise(specimens[0]) if rng.random() < 0.5 else make_specimen()],
        )
    records = [
        (f"{key}.{n}", key, f"B{key}.{n}", *person, *specimen)
        for key, (person, specimens) in subjects.items()
        for n, specimen in enumerate(specimens)
    ]
    schema = ", ".join(
        [
            "molecular_id",
            "subject_id",
            "biospecimen_id",
            *PERSON_FIELDS,
            *SPECIMEN_FIELDS,
        ]
    )
    links = set(
        rows(
            link_subjects(table(spark, schema, *records)).links,
            "subject_id",
            "duplicate_of",
        )
    )
    true_positives = len(links & set(duplicates.items()))
    assert true_positives / len(links) >= 0.9
    assert true_positives / len(duplicates) >= 0.9


def test_links_match_brute_force_scoring_with_nulls_typos_and_unlisted_placeholders(
    spark, monkeypatch
):
    # Synthetic patient data. Each field has its own vocabulary with the cardinality given below.
    monkeypatch.setattr(blocking, "SMALL_BLOCK", 30)
    rng = random.Random(8)
    cardinalities = (3000, 2000, 900, 500, 80, 40, 12, 9, 6, 5, 4, 3)
    fields = [f"field_{n}" for n in range(len(cardinalities))]
    subjects = {
        f"S{n:03d}": [
            f"{k}:{rng.randrange(size)}" for k, size in enumerate(cardinalities)
        ]
        for n in range(900)
    }
    for n in range(120):
        original = subjects[f"S{n:03d}"]
        noisy = [
            rng.choices([value, None, f"typo{rng.random()}"], [70, 22, 8])[0]
            for value in original
        ]
        subjects[f"T{n:03d}"] = [None] * 4 + original[4:] if n < 10 else noisy
    placeholder_subjects = {
        f"F{n}": ["withheld"] * 5 + subjects[f"S{800 + n}"][5:7] + [None] * 5
        for n in range(8)
    }
    records = [
        (key, key, key, *values)
        for key, values in (subjects | placeholder_subjects).items()
    ]
    schema = ", ".join(["molecular_id", "subject_id", "biospecimen_id", *fields])
    result = link_subjects(table(spark, schema, *records), fields)
    assert rows(result.fillers, "subject_id", "field_value") == to_multiset(
        *[(key, "withheld") for key in placeholder_subjects]
    )

    keys = sorted(subjects | placeholder_subjects)
    match_weights = np.zeros((len(keys), len(keys)))
    for field_index, rates in enumerate(result.rates):
        values = np.array(
            [(subjects | placeholder_subjects)[key][field_index] or "" for key in keys]
        )
        counts, m_probability = Counter(values), min(rates.same_person, result.retyped)
        agree_weights = np.array(
            [
                max(log2(m_probability * rates.subjects / counts[value]), 0)
                for value in values
            ]
        )
        disagree_weight = min(log2((1 - m_probability) / (1 - rates.strangers)), 0)
        has_value = ~np.isin(values, ["", "withheld"])
        match_weights += np.where(
            values == values[:, None], agree_weights, disagree_weight
        ) * np.outer(has_value, has_value)
    prior = 0.04 / len(keys)
    probabilities = np.tril(1 / (1 + (1 + prior) / (prior * 2**match_weights)), -1)
    expected = {
        (keys[n], keys[row.argmax()]): row.max()
        for n, row in enumerate(probabilities)
        if row.max() >= 0.3
    }
    assert {
        link[:2]: link.probability for link in result.links.collect()
    } == pytest.approx(expected)
    assert expected.keys() >= {(f"T{n:03d}", f"S{n:03d}") for n in range(10)}
