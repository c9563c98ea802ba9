"""Secret scanning that uses ownership to distinguish live credentials from examples. Built-in Spark functions only.

A key from documentation is copied by many unrelated people, whereas a leaked key stays with one owner,
however often that owner repeats it. Each candidate value is therefore classified by its corpus-wide count
of distinct repositories and owners. Only digests of the values are written or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curarium.functions.sql import unique_column_name
from curarium.llm.joins import MaterializedTable
from curarium.llm.spans import (
    excerpt,
    find_matches,
    let,
    null_as_empty,
    paginate,
    replace_spans,
    sort_spans,
    span,
)
from curarium.runtime.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Attributes:
        before: Regex for the part of the match that precedes the secret value, such as a variable name.
        min_length: Minimum value length. Matches with shorter values are dropped.
        needs_any: Literal substrings, at least one of which occurs in every match.
    """

    kind: str
    before: str
    value: str
    min_length: int
    needs_any: tuple[str, ...] = ()


# A long standalone alphanumeric string with an uppercase letter and at least three groups of digits.
_RANDOM_TOKEN_PATTERN = r"(?<![\w+/])(?=[A-Za-z0-9]{28})(?=[a-z0-9]*+[A-Z])(?:[A-Za-z]*+[0-9]++){3}[A-Za-z0-9]*+(?![+/])"
# Matches of these rules are always reported.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?""",
        "[A-Za-z0-9+/_.=-]++",
        6,
        (":", "="),
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]++", 20, ("AKIA",)),
    SecretRule("hex", "", "[0-9a-f]{24,}+", 24),
)
# Matches of these rules are reported only if classified as live. The token prefixes are those published by providers.
EXTENDED_RULES = (
    SecretRule(
        "provider",
        "",
        r"(?:gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|AIza)[\w-]++",
        24,
        ("_", "-", "AIza"),
    ),
    SecretRule("jwt", "", r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++", 40, ("eyJ",)),
    SecretRule("bearer", "[Bb]earer ++", r"[\w.~+/=-]++", 16, ("earer ",)),
    SecretRule("login", r"://[^\s/:@]++:", r"[^\s/@]++(?=@)", 6, ("://",)),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+",
        r"[A-Za-z0-9+/=\s]++",
        40,
        ("PRIVATE KEY",),
    ),
    SecretRule("random", "", _RANDOM_TOKEN_PATTERN, 28, tuple("0123456789")),
)
KINDS = [rule.kind for rule in (*BASE_RULES, *EXTENDED_RULES)]
BASE_KINDS = KINDS[: len(BASE_RULES)]
# Common placeholders used instead of a real value.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx|1234567|abcdefg"
MIN_ENTROPY_BITS = 2.5
# User-chosen passwords can be plain words, so these kinds reject only very low-entropy values and code references.
CHOSEN_KINDS = ["assign", "login"]
MIN_CHOSEN_ENTROPY_BITS = 1.0
CODE_REFERENCE_PATTERN = r"\A[A-Za-z_]++(?:\.[A-Za-z_]++)++\z"
# Keywords that mark a hex string as a public checksum, and the number of preceding characters to search for them.
CHECKSUM_CUE = (
    r"(?i)\b(?:commits?|revision|checksum|digest|etag|md5|sha-?\d++)(?:sum)?\W{1,4}\z"
)
CUE_CHARS = 24


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership expressions, and the thresholds for classifying a value as a widely copied example.

    Attributes:
        owner: SQL expression for a document's owner. All null owners count as one.
        repository: SQL expression for a document's repository, which is unique only within an owner.
        example_owners: A value with at least this many owners is an example.
        example_repositories: A value in at least this many repositories is an example, unless they all have one owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 50


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    def extract_value(match: Column) -> Column:
        value = (
            regexp_replace(match["value"], rf"\A{rule.before}", "")
            if rule.before
            else match["value"]
        )
        return span(match["start"], match["end"], match["kind"], value=value)

    matches = transform(
        find_matches(text, rule.before + rule.value, rule.kind, rule.needs_any),
        extract_value,
    )
    return F.filter(matches, lambda match: length(match["value"]) >= rule.min_length)


def _find_all_matches(text: Column) -> Column:
    """Return the matches of all rules, each with an ``is_checksum`` flag."""

    def flag_checksum(match: Column, pages: Column) -> Column:
        preceding_text = excerpt(
            pages, greatest(match["start"] - CUE_CHARS, lit(0)), match["start"]
        )
        return match.withField(
            "is_checksum", (match["kind"] == "hex") & preceding_text.rlike(CHECKSUM_CUE)
        )

    def flag_all_checksums(matches: Column) -> Column:
        pages = when(array_contains(matches["kind"], "hex"), paginate(text))
        return let(
            pages,
            lambda bound_pages: transform(
                matches, lambda match: flag_checksum(match, bound_pages)
            ),
        )

    return let(
        concat(
            *(_find_rule_matches(text, rule) for rule in (*BASE_RULES, *EXTENDED_RULES))
        ),
        flag_all_checksums,
    )


def _entropy_bits(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        return acc - let(
            1 - length(replace(value, char)) / length(value), lambda p: p * log2(p)
        )

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _is_plausible_secret(kind: Column, value: Column) -> Column:
    """Check that a value is not a placeholder and is a plausible user-chosen or generated secret, depending on its kind."""
    is_word = value.rlike(r"\A[A-Za-z][a-z_.-]*+\z") & (length(value) < 20)
    is_plausible_password = ~value.rlike(CODE_REFERENCE_PATTERN) & (
        _entropy_bits(value) >= MIN_CHOSEN_ENTROPY_BITS
    )
    is_plausible_token = ~is_word & (_entropy_bits(value) >= MIN_ENTROPY_BITS)
    return ~value.rlike(PLACEHOLDER_PATTERN) & when(
        kind.isin(CHOSEN_KINDS), is_plausible_password
    ).otherwise(is_plausible_token)


def find_candidates(
    documents: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per match in ``(doc_id, text)``, with its value's corpus-wide ``n_owners`` and ``n_repositories``.

    ``verdict`` is ``example`` for a widely copied value, ``checksum`` for a hash preceded by a checksum keyword,
    ``placeholder`` for an implausible value, and ``live`` otherwise. A match spans ``start`` to ``end``, and
    its value begins at ``value_start``.
    """
    text = null_as_empty("text")
    matches_df = documents.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        expr(ownership.owner).alias("owner"),
        expr(ownership.repository).alias("repository"),
        inline(_find_all_matches(text)),
    )
    value = col("value")
    derived_cols = {
        "value_start": col("end") - length(value),
        "digest": sha2(value, 256),
        "if_rare": when(col("is_checksum"), "checksum").when(
            _is_plausible_secret(col("kind"), value), "live"
        ),
    }
    candidates_df = materialize(matches_df.withColumns(derived_cols).drop("value"))

    # To avoid skew, each step aggregates map-side before its shuffle and partitions hot values by repository or owner.
    owner_counts_df = (
        candidates_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    value_counts_df = owner_counts_df.groupBy("digest").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    shared_values = MaterializedTable.of(value_counts_df.filter("n_repositories > 1"))
    joined_df = shared_values.attach(
        candidates_df, ["digest"], spread_by=["doc_id", "start"]
    ).fillna(1, ["n_owners", "n_repositories"])
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_widely_forked = (n_owners > 1) & (
        n_repositories >= ownership.example_repositories
    )
    is_example = (n_owners >= ownership.example_owners) | is_widely_forked
    verdict = when(is_example, "example").otherwise(
        coalesce("if_rare", lit("placeholder"))
    )
    return joined_df.withColumn("verdict", verdict).drop("if_rare", "is_checksum")


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    output_col: str = "secrets",
) -> DataFrame:
    """Add a column of spans ``(start, end, kind, value_start, verdict)``, ordered by start and then by kind.

    The spans are all matches of the base rules plus the live matches of the extended rules. Each input row
    produces one output row, and null or empty text has no spans. Null ids are allowed. Duplicate rows get the
    same spans and are not double-counted. An existing ``output_col`` is overwritten, and empty input gives
    empty output. Very long texts are scanned whole, using a few times their size in memory.
    """
    is_reported = col("kind").isin(BASE_KINDS) | (col("verdict") == "live")
    reported_df = find_candidates(documents, ownership).filter(is_reported)
    spans = collect_set(struct("start", "end", "kind", "value_start", "verdict"))
    sorted_spans = sort_spans(
        spans, lambda s: [s["start"], array_position(lit(KINDS), s["kind"])]
    )
    join_keys = [
        unique_column_name(base_name, [*documents.columns, output_col])
        for base_name in ("_document_id", "_text_hash")
    ]
    spans_by_document = MaterializedTable.of(
        reported_df.groupBy("doc_id", "text_hash")
        .agg(sorted_spans)
        .toDF(*join_keys, output_col)
    )
    key_exprs = [col("doc_id"), xxhash64(null_as_empty("text"))]
    keyed_df = documents.drop(output_col).withColumns(
        dict(zip(join_keys, key_exprs, strict=True))
    )
    joined_df = spans_by_document.attach(
        keyed_df, join_keys, spread_by=join_keys, nulls_match=True
    )
    return joined_df.withColumn(output_col, coalesce(output_col, array())).drop(
        *join_keys
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace live secret values in ``text`` with ``mask``. All rows are kept, and example values are unchanged."""
    secrets_col = unique_column_name("_secrets", documents.columns)
    live_spans = F.filter(secrets_col, lambda s: s["verdict"] == "live")
    value_spans = transform(
        live_spans, lambda s: span(s["value_start"], s["end"], s["kind"])
    )
    scanned_df = scan_secrets(documents, ownership, secrets_col)
    return scanned_df.withColumn(
        "text", replace_spans(col("text"), value_spans, mask)
    ).drop(secrets_col)
