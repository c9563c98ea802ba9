"""Synthetic labelled sentences with fake PII and hard negatives, for teams without labelled data.

Storing real PII as a training set is a privacy risk, so the default model is trained on these examples.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from curarium.llm.personal_candidates import PROSE_WORDS
from curarium.runtime.session import create_literal_dataframe

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
# Template placeholders: # is any digit, N a digit from 2 to 8, H a hexadecimal digit, W a word, U a username,
# M a domain, T a top-level domain, P a common word that precedes "at" in prose and V a rarer one.
# Each kind maps to its templates and the cue phrases that may precede a value.
PII_TEMPLATES = {
    "email": (
        [
            "U [at] M [dot] T",
            "U.U(at)M(dot)T",
            "U at M dot T",
            "U at M dot M dot T",
            "U## @ M.T",
            "U @ M.T",
            "U[at]M.T",
            "U (at) M.M.T",
            "U.U at M.T",
            "U## at M.T",
            "U at gmail.com",
        ],
        [
            "e-mail:",
            "write to",
            "contact",
            "reach me via",
            "send it to",
            "my address is",
            "mail us at",
            "cc",
        ],
    ),
    "ip": (
        [
            "1##.N#.1##.N",
            "N#[.]1##[.]N[.]N#",
            "2HHH:HHH:HHHH:HHHH:HH:HHHH:HHH:HHHH",
            "2HHH:HHH::HHHH:HHH",
            "2HHH:HHHH:H::H",
        ],
        ["IP", "client address", "last login from", "host"],
    ),
    "card": (
        [
            "4###############",
            "################",
            "5### #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ],
        ["card number", "Visa", "paid by credit card", "Karte", "tarjeta"],
    ),
    "phone": (
        [
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0N ## ## ## ##",
            "0N## #######",
            "+N# ### ######",
            "0N#/#######",
            "0N# #### ####",
            "0N# #######",
            "1-N##-N##-####",
            "(0N) #### ####",
        ],
        ["phone:", "call", "Tel.", "mobile", "fax", "téléphone"],
    ),
    "ssn": (
        ["N##-N#-N###", "1##-#N-###N", "N## N# N###"],
        ["SSN", "social security no.", "taxpayer"],
    ),
    "iban": (
        [
            "DE00 #### #### #### #### ##",
            "ES00####################",
            "GB00 ABCD #### #### #### ##",
            "DK00##############",
            "BE00 #### #### ####",
            "FI00 #### #### #### ##",
            "GR00 #### #### #### #### #### ###",
        ],
        ["IBAN", "account", "Konto"],
    ),
}
# Bare digits and plain words count as PII only after a cue phrase.
CUE_REQUIRED_TEMPLATES = {
    "email": ["U at M.T", "U at M.T", "U at M.M.T"],
    "phone": ["N#########", "N##-####", "N## ### ###", "N## ### ####", "0#### ######"],
    "ssn": ["N########", "1########"],
}
# Negative examples: numbers that are not PII in any context, and numbers that are not PII after a negative cue.
DATE_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.20##",
    "0N/1#/19##",
    "19##-20##",
    "20##-0N-1# 1#:3#:4#",
    "1#:3#:4#",
]
AMOUNT_TEMPLATES = [
    "#.########",
    "###.#####",
    "N ### ###",
    "N#.###.###",
    "N## ### ###",
    "N######",
    "N#######",
    "N########",
]
SERIAL_TEMPLATES = [
    "1#########",
    "1############",
    "978##########",
    "978-#-###-#####-#",
    "N#################",
]
CODE_TEMPLATES = [
    "#.#.N###.###",
    "N##.9##.#.N##",
    "AB-######-##",
    "N# N# N# N#",
    "XY## #### ####",
]
NEGATIVE_TEMPLATES = [
    *DATE_TEMPLATES,
    *AMOUNT_TEMPLATES,
    *SERIAL_TEMPLATES,
    *CODE_TEMPLATES,
    "W at W.W and a dot W",
    "W @ ##.##",
]
# Website mentions in prose, which are not PII even after an email cue phrase.
SITE_TEMPLATES = [
    "P at M.T",
    "P at M.T",
    "P at M.M.T",
    "P at www.M.T",
    "P at M.T/W",
    "P at M dot T",
    "P at N.3#",
    "P at N.#pm",
]
# These are not PII either, unless an email cue phrase immediately precedes them.
PLACE_TEMPLATES = [
    "V at M.T",
    "V at M.M.T",
    "V at M dot T",
    "U at M.T",
    "W at M.T",
    "U at M.M.T",
    "U at www.M.T",
]
CUED_NEGATIVE_TEMPLATES = [
    "################",
    "####-####-####-####",
    "N##-N##-####",
    "###-##-####",
    "N.#.#.#",
    "1#.#.N#.#",
    "0#########",
]
NEGATIVE_CUE_PHRASES = [
    "order",
    "invoice no.",
    "tracking number",
    "serial",
    "version",
    "build",
    "ref.",
    "ticket #",
    "SKU",
    "id",
]
WORDS = (
    "the of and a to in was for on with as by from this that is are new please our see more about und der les de que"
).split()
NAMES = "ana ben chloe dmitri eva farid info jo mohammed nils olga peter emily sales webmaster".split()
DOMAINS = "example uni-example mail library my-shop news cs".split()
TOP_LEVEL_DOMAINS = "com org net edu io de fr info nl".split()
RARER_WORDS = (
    "hosted published working accessible directly documentation engineer".split()
)


def _fill_template(template: str, rng: Random) -> str:
    choices = {"#": "0123456789", "N": "2345678", "H": "0123456789abcdef", "W": WORDS}
    choices |= {
        "U": NAMES,
        "M": DOMAINS,
        "T": TOP_LEVEL_DOMAINS,
        "P": PROSE_WORDS.split(),
        "V": RARER_WORDS,
    }
    return "".join(
        rng.choice(choices[char]) if char in choices else char for char in template
    )


def _apply_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        return value[:-1] + str(
            -(
                sum(digits[1::2])
                + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
            )
            % 10
        )
    if kind == "iban":
        number = int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value


def _generate_positive_example(rng: Random) -> tuple[str, list[str], str]:
    """Generate a PII example as ``(kind, preceding phrases, value)``."""
    kind = rng.choice(list(PII_TEMPLATES))
    has_cue = rng.random() < 0.6
    templates, cues = PII_TEMPLATES[kind]
    value = _fill_template(
        rng.choice(templates + CUE_REQUIRED_TEMPLATES.get(kind, []) * has_cue), rng
    )
    if not has_cue:
        return kind, [], _apply_check_digits(kind, value)
    prefix_phrases = [
        *rng.choices(NEGATIVE_CUE_PHRASES, k=rng.random() < 0.15),
        rng.choice(cues),
    ]
    prefix_phrases += rng.choices(WORDS, k=0 if kind == "email" else rng.randrange(3))
    # A number after a cue phrase is PII even if mistyped, so some examples keep their invalid check digits.
    return (
        kind,
        prefix_phrases,
        _apply_check_digits(kind, value) if rng.random() < 0.7 else value,
    )


def _generate_negative_example(rng: Random) -> tuple[None, list[str], str]:
    """Generate a non-PII value that resembles PII, sometimes preceded by a misleading PII cue phrase."""
    pii_cues = [cue for _, cues in PII_TEMPLATES.values() for cue in cues]
    templates, cues = rng.choice(
        [
            (NEGATIVE_TEMPLATES + PII_TEMPLATES["card"][0], [""]),
            (NEGATIVE_TEMPLATES + 3 * CUED_NEGATIVE_TEMPLATES, NEGATIVE_CUE_PHRASES),
            (
                NEGATIVE_TEMPLATES + 3 * CUED_NEGATIVE_TEMPLATES,
                [
                    f"{rng.choice(pii_cues)} {negative_cue}"
                    for negative_cue in NEGATIVE_CUE_PHRASES
                ],
            ),
            (DATE_TEMPLATES + SITE_TEMPLATES, pii_cues),
            (SITE_TEMPLATES, PII_TEMPLATES["email"][1]),
            (SITE_TEMPLATES + PLACE_TEMPLATES, ["", "", "contact the", "write about"]),
        ]
    )
    return None, [rng.choice(cues)], _fill_template(rng.choice(templates), rng)


def _generate_sentence(rng: Random) -> tuple[str, list[dict]]:
    kind, phrases, value = (
        _generate_positive_example(rng)
        if rng.random() < 0.5
        else _generate_negative_example(rng)
    )
    prefix_phrases = [*rng.choices(WORDS, k=rng.randrange(6)), *phrases]
    prefix = "".join(f"{phrase} " for phrase in prefix_phrases if phrase)
    suffix = " ".join(
        [rng.choice(["", ".", ",", "!", "\n"]), *rng.choices(WORDS, k=rng.randrange(5))]
    )
    spans = (
        [{"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}]
        if kind
        else []
    )
    return prefix + value + suffix, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled sentences, about half of which contain one PII span."""
    rng = Random(seed)
    return create_literal_dataframe(
        spark, [_generate_sentence(rng) for _ in range(count)], LABELLED_SCHEMA
    )
