"""Probabilistic record linkage for people enrolled twice under different subject ids.

Subjects are matched with the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field
contributes a match weight in bits: positive when two subjects agree (higher for rarer values), and negative
when they disagree. The model is unsupervised: m-probabilities (agreement for the same person) are estimated
from two specimens of one subject, and u-probabilities (agreement by chance) from value frequencies.

The unit of comparison is a profile: a subject's annotations combined with those of one of its specimens. A
duplicate enrolment may add a new specimen or register the same one again, and scoring covers both cases.
Identical profiles are scored once, however many subjects share them. Blocking only prunes pairs that cannot
be linked, so the result is the same as scoring all pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    collect_list,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from curarium.functions import sql
from curarium.functions.cells import (
    any_of,
    col,
    weighted_mode,
    normalize_text,
    is_in_values,
    missing_as_null,
    string_array_literal,
)
from curarium.functions.sql import literal
from curarium.learning.blocking import assign_blocks
from curarium.learning.fillers import find_filler_values
from curarium.model import (
    EXTERNAL_SPECIMEN_ID,
    RECORD_ID,
    SPECIMEN,
    SPECIMEN_ID,
    SUBJECT,
    SUBJECT_ID,
)
from curarium.operators.columns import blank_to_null, unpivot_to_cells
from curarium.runtime.scratch import materialize
from curarium.scaling.graphs import find_roots
from curarium.scaling.skew import latest_by, lookup, prefilter_by_keys, tiled_join

PERSON_FIELDS = SUBJECT.summary_fields
SPECIMEN_FIELDS = (*SPECIMEN.summary_fields, EXTERNAL_SPECIMEN_ID)
DUPLICATE_RATE = 0.02
MIN_PROBABILITY = 0.3
# Initial probability that a re-entered value matches the original. It is re-estimated from the probable pairs.
REENTRY_AGREEMENT_RATE = 0.95
# One candidate set covers all rates at or above this one. It is regenerated if the estimated rate is lower.
LOW_REENTRY_AGREEMENT_RATE = 0.85
# Probability that two profiles of one person describe the same specimen.
SAME_SPECIMEN_PROBABILITY = 0.25
# Floating-point tolerance for comparing summed match weights.
BITS_TOLERANCE = 1e-9
# If a person has only these values, they are treated as missing and do not count as evidence.
PLACEHOLDERS = (
    "unknown",
    "n/a",
    "na",
    "none",
    "null",
    "missing",
    "not reported",
    "not available",
    "tbd",
    "?",
    "-",
)
RATES_SCHEMA = (
    "field_name string, same_person double, strangers double, subjects bigint"
)
_VOTES = "_votes"
# Within a block, field hashes and weights are packed as 16-bit integers, four per long. Weights are quantized upwards.
_FIELDS_PER_LONG = 4
_STEPS_PER_BIT = 256


class FieldAgreementRates(NamedTuple):
    """A field's m-probability (``same_person``), u-probability (``strangers``) and number of subject values counted."""

    field_name: str
    same_person: float
    strangers: float
    subjects: int

    def if_differs(self, m_probability: float) -> float:
        """Return the disagreement weight in bits, capped at 0, for the given m-probability."""
        return min(log2((1 - m_probability) / (1 - self.strangers)), 0.0)

    def evidence(self, m_probability: float, field_index: int) -> str:
        """Return SQL for the field's match weight in a compared pair, which is 0 if either value is missing."""
        agreement_weight = f"greatest(bits_{field_index} + {log2(m_probability)}D, 0)"
        return f"CASE agrees_{field_index} WHEN true THEN {agreement_weight} WHEN false THEN {self.if_differs(m_probability)}D ELSE 0 END"


class LinkageResult(NamedTuple):
    """Links from probable duplicate enrolments to the subjects they duplicate, and the estimated model parameters.

    Attributes:
        retyped: Estimated probability that a re-entered value matches the original.
        fillers: Values excluded from matching because their subject uses them in place of real data.
    """

    links: DataFrame
    rates: list[FieldAgreementRates]
    retyped: float
    fillers: DataFrame


def link_subjects(
    records: DataFrame,
    person_fields: Sequence[str] = PERSON_FIELDS,
    specimen_fields: Sequence[str] = SPECIMEN_FIELDS,
    duplicate_rate: float = DUPLICATE_RATE,
    min_probability: float = MIN_PROBABILITY,
) -> LinkageResult:
    """Link each subject to its most probable match among subjects with a lower id, if any.

    Larger registries have more chance matches, so a link needs more evidence. The probability is split between
    different people who match a subject equally well; multiple enrolments of one person count once.

    Args:
        person_fields: Any number of person-level fields to compare. Fields missing from ``records`` are skipped.
        specimen_fields: Specimen-level fields to compare, handled the same way.
        duplicate_rate: Expected fraction of subjects that are duplicate enrolments.
        min_probability: Minimum match probability of a reported link.
    """
    person_cols = [name for name in person_fields if name in records.columns]
    specimen_cols = [name for name in specimen_fields if name in records.columns]
    if not (0 < duplicate_rate < 1 and 0 < min_probability < 1 and person_cols):
        raise ValueError(
            "linking takes a field of the person, and a rate and a probability between 0 and 1"
        )
    fields = [*person_cols, *specimen_cols]
    variants = materialize(_count_variants(records, fields))
    specimen_modes = _most_common_values(variants, [SUBJECT_ID, SPECIMEN_ID], fields)
    people = _most_common_values(variants, [SUBJECT_ID], person_cols)
    specimens = specimen_modes.drop(*person_cols)
    person_cells = unpivot_to_cells(people, [SUBJECT_ID], person_cols).dropna()
    specimen_cells = unpivot_to_cells(specimens, [SUBJECT_ID], specimen_cols).dropna()
    value_counts = materialize(_count_subjects_per_value(person_cells, specimen_cells))
    rates = _estimate_agreement_rates(specimen_modes, value_counts, fields)
    fillers = find_filler_values(
        person_cells.union(specimen_cells), value_counts, person_cols
    )
    subject_profiles = materialize(
        _build_profiles(
            _remove_filler_values(people, fillers, person_cols),
            _remove_filler_values(specimens, fillers, specimen_cols),
            fields,
        )
    )
    membership = subject_profiles.select(SUBJECT_ID, "profile").distinct()
    profiles = materialize(_deduplicate_profiles(subject_profiles))
    weighted_profiles = materialize(_weight_profiles(profiles, value_counts, rates))

    subject_count = max(subject_profiles.select(SUBJECT_ID).distinct().count(), 1)
    prior_bits = log2(2 * duplicate_rate / subject_count)
    threshold_bits = (
        log2(min_probability / (1 - min_probability)) - prior_bits - BITS_TOLERANCE
    )
    block_members = _add_packed_codes(
        assign_blocks(
            _add_blocking_traits(weighted_profiles, len(fields)), threshold_bits
        ),
        weighted_profiles,
        len(fields),
    )

    @cache
    def get_candidates(reentry_rate: float) -> DataFrame:
        bound_predicate = f"{_evidence_upper_bound_sql(rates[: len(person_cols)], len(rates), reentry_rate)} >= {threshold_bits}D"
        return materialize(
            _compare_pairs(
                _generate_candidate_pairs(block_members, bound_predicate),
                profiles,
                weighted_profiles,
                len(rates),
            )
        )

    def score_candidates(reentry_rate: float) -> DataFrame:
        pairs = get_candidates(min(reentry_rate, LOW_REENTRY_AGREEMENT_RATE))
        return _score_pairs(
            pairs,
            rates[: len(person_cols)],
            rates[len(person_cols) :],
            prior_bits,
            reentry_rate,
        )

    is_probable = F.col("probability") >= min_probability
    reentry_rate = _estimate_reentry_agreement(
        score_candidates(REENTRY_AGREEMENT_RATE).filter(is_probable), person_cols
    )
    links = _select_best_matches(
        materialize(score_candidates(reentry_rate).filter(is_probable)), membership
    )
    return LinkageResult(links.filter(is_probable), rates, reentry_rate, fillers)


def _count_variants(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count records per subject, specimen and combination of field values, ignoring case and padding."""
    specimen_id = coalesce(missing_as_null(SPECIMEN_ID), RECORD_ID).alias(SPECIMEN_ID)
    values = [normalize_text(missing_as_null(name)).alias(name) for name in fields]
    normalized = records.select(
        missing_as_null(SUBJECT_ID).alias(SUBJECT_ID), specimen_id, *values
    )
    grouped = normalized.dropna(subset=[SUBJECT_ID, SPECIMEN_ID]).groupBy(
        *map(col, normalized.columns)
    )
    return blank_to_null(
        grouped.agg(F.count("*").alias(_VOTES)), keep=[SUBJECT_ID, SPECIMEN_ID]
    )


def _most_common_values(
    variants: DataFrame, by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per entity with each field's mode. Only entities with conflicting records need a vote count."""
    has_conflict = any_of(
        ~F.min(col(name)).eqNullSafe(F.max(col(name))) for name in fields
    )
    min_values = [F.min(col(name)).alias(name) for name in fields]
    entities = materialize(
        variants.groupBy(*by).agg(has_conflict.alias("_is_disputed"), *min_values)
    )
    conflicting_keys = materialize(entities.filter("_is_disputed").select(*by))
    conflicting_variants = lookup(
        variants, conflicting_keys, by, "left_semi", spread_by=[SPECIMEN_ID, *fields]
    )
    cells = unpivot_to_cells(conflicting_variants, [*by, _VOTES], fields).dropna()
    resolved = (
        cells.groupBy(*by, "field_name", "field_value")
        .agg(F.sum(_VOTES).alias(_VOTES))
        .groupBy(*by, "field_name")
        .agg(weighted_mode("field_value", _VOTES).alias("field_value"))
        .groupBy(*by)
        .agg(
            *(
                F.min(when(F.col("field_name") == name, F.col("field_value"))).alias(
                    name
                )
                for name in fields
            )
        )
    )
    return (
        entities.filter("NOT _is_disputed")
        .drop("_is_disputed")
        .union(materialize(resolved))
    )


def _count_subjects_per_value(
    person_cells: DataFrame, specimen_cells: DataFrame
) -> DataFrame:
    """Count distinct subjects per field value. Only specimen values can repeat within a subject."""
    person_counts = person_cells.groupBy("field_name", "field_value").agg(
        F.count("*").alias("holders")
    )
    return person_counts.union(
        specimen_cells.groupBy("field_name", "field_value").agg(
            count_distinct(SUBJECT_ID)
        )
    )


def _estimate_agreement_rates(
    specimen_modes: DataFrame, holders: DataFrame, fields: Sequence[str]
) -> list[FieldAgreementRates]:
    """Estimate m from two hash-sampled specimens per subject, and u from value counts. Smoothing keeps weights finite."""

    def sampled_pair_agrees(value_hash: Column) -> Column:
        sample_key = when(value_hash.isNotNull(), F.col("_lot"))
        return when(
            F.count(value_hash) > 1,
            min_by(value_hash, sample_key) == max_by(value_hash, sample_key),
        )

    def smoothed_rate(agrees: Column) -> Column:
        smoothed = (count_if(agrees) + 1) / (F.count(agrees) + 2)
        return when(F.count(agrees) > 0, smoothed).otherwise(REENTRY_AGREEMENT_RATE)

    # Aggregate hashes rather than strings to avoid a sort-based aggregation.
    hash_cols = [
        when(col(name).isNotNull(), xxhash64(col(name))).alias(name) for name in fields
    ]
    hashed = specimen_modes.select(
        SUBJECT_ID, xxhash64(SPECIMEN_ID).alias("_lot"), *hash_cols
    )
    agreements = hashed.groupBy(SUBJECT_ID).agg(
        *(sampled_pair_agrees(col(name)).alias(name) for name in fields)
    )
    (m_probabilities,) = agreements.agg(
        *(smoothed_rate(col(name)).alias(name) for name in fields)
    ).collect()
    u_stats = holders.groupBy("field_name").agg(
        expr(
            "struct((sum(holders * (holders - 1D)) + 1) / (pow(sum(holders), 2) + 2), sum(holders))"
        )
    )
    u_stats_by_field = dict(u_stats.collect())
    return [
        FieldAgreementRates(
            name, m_probabilities[name], *u_stats_by_field.get(name, (0.5, 0))
        )
        for name in fields
    ]


def _remove_filler_values(
    entities: DataFrame, fillers: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Null out each subject's filler values in person or specimen rows, and drop rows with no values left."""
    fillers_by_subject = fillers.groupBy(SUBJECT_ID).agg(
        collect_list("field_value").alias("_fillers")
    )
    joined = lookup(
        entities, fillers_by_subject, [SUBJECT_ID], "left", spread_by=entities.columns
    )
    cleaned_cols = {
        name: when(array_contains("_fillers", col(name)), None).otherwise(col(name))
        for name in fields
    }
    return (
        joined.withColumns(cleaned_cols)
        .drop("_fillers")
        .filter(any_of(col(name).isNotNull() for name in fields))
    )


def _build_profiles(
    people: DataFrame, specimens: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build each subject's profiles, with the n-th field as ``value_n`` and a digest of the values as ``profile``."""
    without_specimen = people.join(
        specimens.select(SUBJECT_ID).distinct(), SUBJECT_ID, "left_anti"
    )
    joined = lookup(
        specimens,
        people,
        [SUBJECT_ID],
        "left",
        spread_by=[SPECIMEN_ID],
        may_broadcast=False,
    )
    has_person_data = any_of(
        ~is_in_values(name, PLACEHOLDERS) for name in people.drop(SUBJECT_ID).columns
    )
    flagged = joined.unionByName(without_specimen, allowMissingColumns=True).withColumn(
        "_is_described", has_person_data
    )
    values = {
        f"value_{i}": when(
            F.col("_is_described") | ~is_in_values(name, PLACEHOLDERS), col(name)
        )
        for i, name in enumerate(fields)
    }
    profiles = flagged.select(
        SUBJECT_ID, *(value.alias(name) for name, value in values.items())
    )
    return profiles.withColumn("profile", unhex(sha2(to_json(array(*values)), 256)))


def _deduplicate_profiles(subject_profiles: DataFrame) -> DataFrame:
    """Return one row per profile, with a surrogate key ``number`` and its minimum and maximum subject ids."""
    min_subject_id = F.min(SUBJECT_ID).alias("first_holder")
    max_subject_id = F.max(SUBJECT_ID).alias("last_holder")
    profiles = subject_profiles.groupBy(
        "profile", *subject_profiles.drop("profile", SUBJECT_ID).columns
    ).agg(min_subject_id, max_subject_id)
    return profiles.withColumn("number", monotonically_increasing_id())


def _weight_profiles(
    profiles: DataFrame, holders: DataFrame, rates: Sequence[FieldAgreementRates]
) -> DataFrame:
    """Replace each profile value with its hash ``code_n`` and its inverse-frequency weight ``bits_n``."""
    field_names = sql.array((literal(rate.field_name) for rate in rates), "string")
    totals = sql.array((f"{rate.subjects}D" for rate in rates), "double")
    indexed_counts = holders.selectExpr(
        "*", f"int(array_position({field_names}, field_name) - 1) AS place"
    )
    value_weights = indexed_counts.selectExpr(
        "place", "field_value", f"log2({totals}[place] / holders) AS bits", "holders"
    )
    # Most distinct values belong to a single subject, so only shared values go in the lookup table.
    shared_weights = materialize(value_weights.filter("holders > 1").drop("holders"))
    keys = ["number", "first_holder", "last_holder"]
    field_indices = range(len(rates))
    values = posexplode(array(*(f"value_{i}" for i in field_indices))).alias(
        "place", "field_value"
    )
    cells = profiles.select(*keys, values).dropna(subset=["field_value"])
    weighted_cells = lookup(
        cells, shared_weights, ["place", "field_value"], "left", spread_by=["number"]
    ).selectExpr(
        *keys,
        "place",
        "xxhash64(field_value) AS code",
        f"coalesce(bits, log2({totals}[place])) AS bits",
    )
    pivot_exprs = (
        f"max(IF(place = {i}, {prefix}, NULL)) AS {prefix}_{i}"
        for prefix in ("code", "bits")
        for i in field_indices
    )
    return weighted_cells.groupBy(*keys).agg(*map(expr, pivot_exprs))


def _add_blocking_traits(weighted_profiles: DataFrame, field_count: int) -> DataFrame:
    """Add the ``traits`` map used for blocking, with fields encoded as indices and values as hashes."""
    entry_template = (
        "{0}, struct(bits_{0} AS bits, {0} AS field_name, code_{0} AS value)"
    )
    traits = ", ".join(map(entry_template.format, range(field_count)))
    return weighted_profiles.selectExpr(
        "*",
        f"map_filter(map({traits}), (place, trait) -> trait.bits IS NOT NULL) AS traits",
    )


def _packed_field_position(field_index: int) -> tuple[int, int]:
    """Return the index of the packed long that stores a field, and the field's bit offset within it."""
    return field_index // _FIELDS_PER_LONG, 16 * (field_index % _FIELDS_PER_LONG)


def _add_packed_codes(
    block_members: DataFrame, weighted_profiles: DataFrame, field_count: int
) -> DataFrame:
    """Add each block member's subject id range, and a 16-bit hash and weight per value (both 0 if missing).

    A profile is shuffled once per block, so the hashes and weights are bit-packed. Hash collisions and rounding
    can only overestimate a pair's weight, and the pair is then scored on its actual values.
    """
    packed_exprs = defaultdict(list)
    for i in range(field_count):
        word_index, shift = _packed_field_position(i)
        packed_exprs[f"codes_{word_index}"].append(
            f"shiftleft(coalesce(pmod(code_{i}, 65535) + 1, 0L), {shift})"
        )
        packed_exprs[f"steps_{word_index}"].append(
            f"shiftleft(coalesce(ceil(bits_{i} * {_STEPS_PER_BIT}), 0L), {shift})"
        )
    id_cols = ["number", "first_holder", "last_holder"]
    packed = weighted_profiles.selectExpr(
        *id_cols,
        *(f"{' | '.join(packed_exprs[name])} AS {name}" for name in packed_exprs),
    )
    joined = materialize(
        lookup(
            block_members, packed, ["number"], spread_by=["block"], may_broadcast=False
        )
    )
    # These columns are compared for every pair, which is much faster when they are non-nullable.
    return joined.fillna(0, [*packed_exprs])


def _generate_candidate_pairs(
    block_members: DataFrame, bound_predicate: str
) -> DataFrame:
    """Pair each profile (``number``) with linkable profiles of lower-id subjects in its blocks (``other_number``).

    Blocks of any size are supported; large ones are joined in tiles. Pairs that fail ``bound_predicate`` can
    neither be a link nor tie with one, so they are filtered out before the next shuffle.
    """
    later = block_members.filter("earliest IS NULL OR last_holder > earliest").drop(
        "first_holder", "earliest", "latest"
    )
    other_codes = (
        f"{name} AS other_{name}"
        for name in block_members.columns
        if name.startswith("codes_")
    )
    earlier = block_members.filter(
        "latest IS NULL OR first_holder < latest"
    ).selectExpr("block", "number AS other_number", "first_holder", *other_codes)
    pairs = tiled_join(later, earlier, ["block"]).filter(
        f"first_holder < last_holder AND {bound_predicate}"
    )
    return materialize(pairs.select("number", "other_number").distinct())


def _evidence_upper_bound_sql(
    person_rates: Sequence[FieldAgreementRates], field_count: int, reentry_rate: float
) -> str:
    """Return SQL for a cheap upper bound on a pair's match weight: agreement weights less person-field penalties."""
    penalties = [
        rate.if_differs(min(rate.same_person, reentry_rate)) * _STEPS_PER_BIT
        for rate in person_rates
    ]

    def quantized_weight_sql(field_index: int) -> str:
        word_index, shift = _packed_field_position(field_index)
        code, other_code, weight = (
            f"(shiftright({prefix}_{word_index}, {shift}) & 65535)"
            for prefix in ("codes", "other_codes", "steps")
        )
        mismatch_weight = (
            f"IF({code} = 0 OR {other_code} = 0, 0D, {penalties[field_index]}D)"
            if field_index < len(penalties)
            else "0D"
        )
        return f"IF({code} = {other_code}, {weight}, {mismatch_weight})"

    return f"({' + '.join(map(quantized_weight_sql, range(field_count)))}) * {1 / _STEPS_PER_BIT}D"


def _compare_pairs(
    candidates: DataFrame,
    profiles: DataFrame,
    weighted_profiles: DataFrame,
    field_count: int,
) -> DataFrame:
    """Build each pair's comparison vector: per field, an agreement flag (null if either is missing) and a weight."""
    left_key = ["number"]
    right_key = ["other_number"]
    field_indices = range(field_count)
    other_profiles = profiles.selectExpr(
        "number AS other_number",
        "first_holder AS duplicate_of",
        *(f"value_{i} AS other_{i}" for i in field_indices),
    )
    weight_cols = [f"bits_{i}" for i in field_indices]
    pairs = lookup(candidates, other_profiles, right_key, spread_by=left_key)
    for lookup_df in (
        profiles.drop("first_holder"),
        weighted_profiles.select("number", *weight_cols),
    ):
        pairs = lookup(
            pairs,
            prefilter_by_keys(lookup_df, candidates.select(left_key)),
            left_key,
            spread_by=right_key,
            keys_like=candidates,
        )
    agreements = (f"value_{i} = other_{i} AS agrees_{i}" for i in field_indices)
    return pairs.selectExpr(
        "profile", "last_holder", "duplicate_of", *agreements, *weight_cols
    )


def _estimate_reentry_agreement(
    scored_pairs: DataFrame, person_fields: Sequence[str]
) -> float:
    """Estimate the person-field agreement rate in one expectation-maximization step, weighting pairs by probability.

    A subject duplicates at most one person, so only its best pair is used. This keeps large groups of similar
    subjects from dominating the estimate.
    """
    best_pairs = latest_by(
        scored_pairs,
        ["last_holder"],
        ["evidence_bits", "profile", "agreeing_fields", "differing_fields"],
    )
    agree_sum, disagree_sum = (
        F.sum(
            F.col("probability")
            * size(
                array_intersect(split(name, ","), string_array_literal(person_fields))
            )
        )
        for name in ("agreeing_fields", "differing_fields")
    )
    agree_count, disagree_count = (
        count or 0 for count in best_pairs.agg(agree_sum, disagree_sum).first()
    )
    # Smooth towards the initial rate, with a pseudo-count equivalent to one disagreement.
    return 1 - (disagree_count + 1) / (
        agree_count + disagree_count + 1 / (1 - REENTRY_AGREEMENT_RATE)
    )


def _score_pairs(
    pairs: DataFrame,
    person_rates: Sequence[FieldAgreementRates],
    specimen_rates: Sequence[FieldAgreementRates],
    prior_bits: float,
    reentry_rate: float,
) -> DataFrame:
    """Score each pair on all fields. The ``probability`` assumes that no other person matches equally well."""
    field_indices = {
        rate.field_name: i for i, rate in enumerate([*person_rates, *specimen_rates])
    }

    def total_weight_sql(
        rates: Sequence[FieldAgreementRates], is_reentry: bool = False
    ) -> str:
        weights = (
            rate.evidence(
                reentry_rate if is_reentry else min(rate.same_person, reentry_rate),
                field_indices[rate.field_name],
            )
            for rate in rates
        )
        return f"aggregate({sql.array(weights, 'double')}, 0D, (a, b) -> a + b)"

    def field_list_sql(agrees: str) -> str:
        name_exprs = (
            f"IF(agrees_{i} = {agrees}, {literal(name)}, NULL)"
            for name, i in sorted(field_indices.items())
        )
        return f"concat_ws(',', {', '.join(name_exprs)})"

    same_specimen_ratio, new_specimen_ratio = (
        f"pow(2, {total_weight_sql(specimen_rates, is_reentry)})"
        for is_reentry in (True, False)
    )
    match_likelihood = f"{SAME_SPECIMEN_PROBABILITY}D * {same_specimen_ratio} + {1 - SAME_SPECIMEN_PROBABILITY}D * {new_specimen_ratio}"
    # Misfiled specimens are about as common as duplicate enrolments, so a specimen match alone is not conclusive.
    non_match_likelihood = f"1 + {2**prior_bits}D * {same_specimen_ratio}"
    match_weight = f"{total_weight_sql(person_rates)} + log2(({match_likelihood}) / ({non_match_likelihood}))"
    # Use a generator so that filter pushdown does not evaluate the expression again, as it would for a plain column.
    return pairs.withColumn(
        "evidence_bits", explode_outer(array(expr(match_weight)))
    ).selectExpr(
        "profile",
        "last_holder",
        "duplicate_of",
        f"1 / (1 + pow(2, -evidence_bits - ({prior_bits}D))) AS probability",
        "evidence_bits",
        f"{field_list_sql('true')} AS agreeing_fields",
        f"{field_list_sql('false')} AS differing_fields",
    )


def _select_best_matches(scored_pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Select each subject's best match with a lower id, splitting the probability between tied people.

    Ties are broken by the lowest id. Tied matches whose own links resolve to the same root enrolment count
    as one person.
    """
    match_cols = scored_pairs.drop("profile", "last_holder").columns
    matches = tiled_join(materialize(membership), scored_pairs, ["profile"]).filter(
        f"duplicate_of < {SUBJECT_ID}"
    )
    matches = materialize(matches.select(SUBJECT_ID, *match_cols))
    max_weights = matches.groupBy(SUBJECT_ID).agg(
        F.max("evidence_bits").alias("most_bits")
    )
    with_max_weight = lookup(matches, max_weights, [SUBJECT_ID], spread_by=match_cols)
    tied_matches = materialize(
        with_max_weight.filter(
            F.col("evidence_bits") >= F.col("most_bits") - BITS_TOLERANCE
        )
    )
    best_matches = (
        tied_matches.groupBy(SUBJECT_ID)
        .agg(F.min(struct(*match_cols)).alias("best"))
        .select(SUBJECT_ID, "best.*")
    )
    roots = find_roots(
        best_matches.select(SUBJECT_ID, "duplicate_of").toDF("node", "parent")
    )
    root_lookup = roots.selectExpr("node AS duplicate_of", "root")
    with_roots = lookup(
        tied_matches, root_lookup, ["duplicate_of"], "left", spread_by=[SUBJECT_ID]
    )
    person_counts = with_roots.groupBy(SUBJECT_ID).agg(
        count_distinct(coalesce("root", "duplicate_of")).alias("people")
    )
    adjusted_probability = expr("probability / (1 + (people - 1) * probability)")
    return (
        best_matches.join(person_counts, SUBJECT_ID)
        .withColumn("probability", adjusted_probability)
        .drop("people")
    )
