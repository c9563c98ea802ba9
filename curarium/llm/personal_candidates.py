"""Detect definite and candidate PII spans and extract their features, using only built-in Spark functions.

Regex quantifiers are possessive or bounded, and long runs are matched only from their start, so that
no input can overflow the regex engine's stack or cause quadratic backtracking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
)

from curarium.llm.spans import excerpt, find_matches, let, paginate, span

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "ssn", "iban"]
CONTEXT_CHARS = 32

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# High-recall patterns, each with prefilter substrings: if any are listed, a text must contain one to be searched.
_SPELLED_EMAIL = (
    rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    ("[at]", "(at)", "[at)", "(at]", " at ", " @ "),
)
_NUMERIC_PATTERNS = (
    ("ip", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])", ()),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])", (":",)),
    (
        "card",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}+|(?:[ .-][0-9]{4,6}+){2}(?:[ .-][0-9]{1,4}+)?)(?![0-9])",
        (),
    ),
    ("phone", r"[+(]?(?<![0-9])[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])", ()),
    ("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])", ()),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", ()),
)
# Context keywords that precede each kind of PII, keywords that precede non-PII numbers, and units that follow those.
CUE_PATTERNS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|address|host|client|login|server",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|cell|fax|dial|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
}
NEGATIVE_CUE_PATTERN = r"order|invoice|tracking|serial|isbn|version|build|release|\bref|\bsku|\bid\b|ticket|timestamp|total|\bdoi|[$€£#]"
UNIT_PATTERN = r"\A ?(?:%|€|(?:bytes|usd|eur|km|kg|ms|people|units)\b)"
# Distinguishing formats: dates, decimals, thousands separators, social security numbers, local phone numbers, times.
SHAPE_PATTERNS = (
    r"\A(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d ?- ?(?:19|20)\d\d)(?!\d)",
    r"\A\d++\.\d++\z",
    r"\A[1-9]\d{0,2}(?:[ .]\d{3})++\z",
    r"\A(?!000|666|9)\d{3}[ -](?!00)\d\d[ -](?!0000)\d{4}\z",
    r"\A\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\z",
    r"\A\d\d?(?::\d\d)++\z",
    r"\A\+",
    r"\A0",
    r"[\[(]",
    r"(?:com|org|net|edu|gov|io|de|fr|es|uk)\z",
)
# Words that precede "at" in ordinary prose, where what follows is a website rather than an email domain.
PROSE_WORDS = (
    "us me him her them it you is are was be not or and out up here there now online free only also more all today "
    "look looks work works live lives stay see find shop job jobs code data docs details site page post home"
)
# Patterns that distinguish an obfuscated email address from such prose by its first word, separators and domain.
ADDRESS_SHAPE_PATTERNS = (
    rf"(?i)\A(?:{'|'.join(PROSE_WORDS.split())}) ",
    r"(?i)\A[a-z]{5,}+(?<=ed|ing|ble|ly|ion|ions|ent|ents|er|ers|or) ",
    r"\A[A-Za-z]*+[0-9._+]",
    r"\A\S++ at ",
    r"[ \[(]dot[ \])]",
    r"(?i)\b(?:gmail|hotmail|outlook|yahoo|icloud|protonmail|gmx)\b",
    r"\bwww\b",
)
# A phrase that immediately precedes an email address.
ADDRESS_CUE_PATTERN = r"(?:\bto|mail|contact|reach|via|\bcc|address|\b(?:me|us|her|him|them) (?:at|on))(?: is)?:? \z"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        # Lookup table for doubling a digit and summing the digits of the result.
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return (
        aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10 == 0
    )


def _passes_mod_97(value: Column) -> Column:
    """Check whether an account number has valid IBAN check digits."""

    def update_remainder(remainder: Column, code: Column) -> Column:
        return (
            when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                remainder * 100 + code - ord("A") + 10
            )
            % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return (
        aggregate(transform(split(rotated, ""), F.ascii), lit(0), update_remainder) == 1
    )


def _has_valid_octets(address: Column) -> Column:
    return address.rlike(
        r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|\[\.\]|\z)){4}\z"
    )


def find_base_spans(text: Column) -> Column:
    """Find high-confidence email, IP, card and phone spans using strict patterns and checksums."""

    def find_valid_matches(
        pattern: str, kind: str, validator: Callable[[Column], Column], *prefilters: str
    ) -> Column:
        return F.filter(
            find_matches(text, pattern, kind, prefilters),
            lambda match: validator(match["value"]),
        )

    def is_card(value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digits: (length(digits) <= 19) & passes_luhn(digits),
        )

    numeric_spans = concat(
        find_valid_matches(
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "ip", _has_valid_octets
        ),
        find_valid_matches("[0-9](?:[ -]?[0-9]){15,}+", "card", is_card),
        find_valid_matches(
            r"\+[0-9][ ().0-9-]+[0-9]",
            "phone",
            lambda value: length(_extract_digits(value)).between(8, 15),
            "+",
        ),
    )
    return concat(
        find_matches(text, _EMAIL, "email", ["@"]),
        _spans_if_has_digit(text, numeric_spans),
    )


def _spans_if_has_digit(text: Column, spans: Column) -> Column:
    return when(text.rlike("[0-9]"), spans).otherwise(array())


def _features(seen: Column) -> Column:
    """Build the integer feature vector describing a candidate's format and surrounding context."""
    kind, value, digits, before, after = (
        seen[name] for name in ("kind", "value", "digits", "before", "after")
    )
    has_kind_cue = coalesce(
        *(
            when(kind == name, before.rlike(f"(?iu){cues}"))
            for name, cues in CUE_PATTERNS.items()
        )
    )
    # When both a positive and a negative cue appear, the one nearer the candidate takes precedence.
    after_negative_cue = regexp_replace(
        before, f"(?is).*(?:{NEGATIVE_CUE_PATTERN})", ""
    )
    kind_cue_is_nearest = coalesce(
        *(
            when(kind == name, after_negative_cue.rlike(f"(?iu){cues}"))
            for name, cues in CUE_PATTERNS.items()
        )
    )
    passes_checksum = when(kind == "card", passes_luhn(digits)).when(
        kind == "iban", _passes_mod_97(value)
    )
    features = [
        *(kind == name for name in KINDS),
        length(value),
        length(digits),
        F.ascii(digits),
        regexp_count(value, lit(r"\w+")),
        passes_checksum.otherwise(_has_valid_octets(value)),
        *(value.rlike(shape) for shape in (*SHAPE_PATTERNS, *ADDRESS_SHAPE_PATTERNS)),
        has_kind_cue,
        when(kind == "email", before.rlike(f"(?i){ADDRESS_CUE_PATTERN}")).otherwise(
            kind_cue_is_nearest
        ),
        before.rlike(f"(?i){NEGATIVE_CUE_PATTERN}"),
        after.rlike(f"(?i){UNIT_PATTERN}"),
        before.rlike(r"(?:\w|\w[./-]|[0-9)] )\z"),
        after.rlike(r"\A(?:\w|[ .:/-][0-9])"),
    ]
    return array(*(feature.cast("int") for feature in features))


def find_candidate_spans(text: Column) -> Column:
    """Find the matches of all high-recall patterns, each with its ``features``. Matches may overlap."""
    numeric_spans = concat(
        *(
            find_matches(text, pattern, kind, prefilters)
            for kind, pattern, prefilters in _NUMERIC_PATTERNS
        )
    )
    matches = concat(
        find_matches(text, _SPELLED_EMAIL[0], "email", _SPELLED_EMAIL[1]),
        _spans_if_has_digit(text, numeric_spans),
    )

    def featurize(match: Column, pages: Column) -> Column:
        start, end = match["start"], match["end"]
        before = excerpt(pages, greatest(start - CONTEXT_CHARS, lit(0)), start)
        after = excerpt(pages, end, end + CONTEXT_CHARS)
        value = match["value"]
        candidate = span(
            start,
            end,
            match["kind"],
            value=value,
            digits=_extract_digits(value),
            before=before,
            after=after,
        )
        return span(start, end, match["kind"], features=let(candidate, _features))

    def featurize_all(spans: Column) -> Column:
        pages_expr = when(size(spans) > 0, paginate(text))
        return let(
            pages_expr,
            lambda pages: transform(spans, lambda match: featurize(match, pages)),
        )

    return let(matches, featurize_all)
