"""All credentials in these tests are fake."""

import re
from collections import defaultdict
from random import Random
from unittest.mock import Mock

from curarium.llm import secret_scan
from curarium.llm.queries import secret_findings
from curarium.llm.secret_scan import (
    OwnershipConfig,
    find_candidates,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, PYTHON_NODE_PATTERN, random_texts
from tests.support import to_multiset, get_physical_plan, rows, table

DOCUMENT_SCHEMA = "doc_id bigint, text, source"
FRAGMENTS = [
    *"password PassWD secret ſecret toKen toKen api_key APIKEY AKIA".split(),
    *"\" ' : = = é \U0001f9ec x7 Q7ZK2M9T 0a1b2c3d4e5f".split(),
    *[" ", " ", "\n", "-+/._"],
]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    adversarial_texts = [
        "a" * 300_000,
        "token" + " " * 200_000,
        "AKIA" * 50_000,
        "token=q7zk2m9t é\n" * 20_000,
    ]
    texts = [*random_texts(FRAGMENTS, 1500, 40), *EDGE_CASE_TEXTS, *adversarial_texts]
    table(
        spark, DOCUMENT_SCHEMA, *[(n, text, "s") for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for row in secret_findings(spark, tmp_path).collect():
        expected = brute_force.find_secrets(texts[row.doc_id])
        assert row.base_sha256 == brute_force.sha256(
            brute_force.format_spans(expected)
        ), texts[row.doc_id][:200]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert set(row.spans.split(",")) >= set(
            brute_force.format_spans(expected).split(",")
        ) - {""}


def test_ownership_distinguishes_copied_examples_from_live_credentials(either):
    occurrences = {
        "Zq8Manual3xV": [(f"owner{n}", "docs") for n in range(5)],
        "Zq8Forked3xV": [("ann", f"fork{n}") for n in range(49)] + [("bob", "fork0")],
        "Zq8Leaked3xV": [("ann", f"service{n % 60}") for n in range(300)],
        "Zq8Shared3xV": [("ann", "a"), ("bob", "a"), (None, None), (None, None)],
        "your_key_1": [("ann", "a")],
        "aaaaaaaa1": [("ann", "a")],
    }
    records = [
        (f"token: {value}", *location)
        for value, locations in occurrences.items()
        for location in locations
    ]
    documents_df = table(
        either,
        f"{DOCUMENT_SCHEMA}, repo",
        *[(n, *record) for n, record in enumerate(records)],
    )
    candidates_df = find_candidates(
        documents_df, OwnershipConfig(repository="repo")
    ).select("digest", "n_owners", "n_repositories", "verdict")
    expected = [
        (5, 5, "example"),
        (2, 50, "example"),
        (1, 60, "live"),
        (3, 3, "live"),
        *[(1, 1, "placeholder")] * 2,
    ]
    assert rows(candidates_df.distinct()) == to_multiset(
        *[
            (brute_force.sha256(value), *stats)
            for value, stats in zip(occurrences, expected, strict=True)
        ]
    )


def test_owner_and_repository_counts_match_brute_force(spark):
    rng = Random(4)
    locations_by_digest = defaultdict(set)
    documents = []
    for doc_id in range(400):
        owner = rng.choice(["ann", "ann", "bob", "cy", "di", "ed", None])
        repository = f"r{rng.randrange(9)}"
        values = [
            f"Zq8v{int(rng.paretovariate(0.7)):03d}" for _ in range(rng.randrange(4))
        ]
        documents.append(
            (doc_id, " ".join(f"token={value}" for value in values), owner, repository)
        )
        for value in values:
            locations_by_digest[brute_force.sha256(value)].add((owner, repository))
    candidates_df = find_candidates(
        table(spark, f"{DOCUMENT_SCHEMA}, repo", *documents),
        OwnershipConfig(repository="repo"),
    )
    expected = {
        (digest, len(dict(locations)), len(locations))
        for digest, locations in locations_by_digest.items()
    }
    assert set(rows(candidates_df, "digest", "n_owners", "n_repositories")) == expected


def test_redacts_single_owner_passwords_but_not_copied_examples_or_commit_hashes(spark):
    leaks = ["password=Sunshine", "password = correcthorsebattery", "passwd: banana"]
    harmless = [
        "password = self.password",
        f"fixed in commit {'9f3a7c1e5b' * 4}",
        *["password=Tutorial"] * 5,
    ]
    documents_df = table(
        spark,
        DOCUMENT_SCHEMA,
        *[(n, text, f"owner{n}") for n, text in enumerate(leaks + harmless)],
    )
    redacted = [re.sub(r"\w+$", "<SECRET>", text) for text in leaks]
    assert rows(redact_secrets(documents_df), "doc_id", "text") == to_multiset(
        *enumerate(redacted + harmless)
    )


def test_extended_rules_report_only_live_secrets_without_python_udfs(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=secret_scan.materialize)
    monkeypatch.setattr(secret_scan, "materialize", materialize_spy)
    value = "q7ZK2m9Tx4Lp0Vb8Rn3Wd6Ys"
    leaks = {
        "provider": f"ghp_{value}",
        "bearer": f"Bearer {value}",
        "login": f"db://app:{value}@host",
    }
    leaks["random"] = f"key {value}Hc5G, not AbstractSha256DigestFactoryBean2"
    copied_examples = [(9, f"npm_{value}", f"owner{n}") for n in range(6)]
    scanned_df = scan_secrets(
        table(
            spark,
            DOCUMENT_SCHEMA,
            *[(1, text, "ann") for text in leaks.values()],
            *copied_examples,
        )
    )
    assert rows(scanned_df.selectExpr("explode(secrets.kind)", "text")) == to_multiset(
        *leaks.items()
    )
    assert not re.search(
        PYTHON_NODE_PATTERN,
        get_physical_plan(scanned_df)
        + get_physical_plan(materialize_spy.call_args.args[0]),
    )


def test_redaction_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    leak = '\U0001f9ec token = "{0}" and {0}'.format("9f3a7c1e5b" * 4)
    redacted = '\U0001f9ec token = "<SECRET>" and <SECRET>'
    records = [
        (1, leak),
        (1, leak),
        (1, "clean"),
        (None, "é" * 3000 + leak),
        (2, None),
        (3, "password: changeme"),
    ]
    expected = [
        (doc_id, text and text.replace(leak, redacted), None, "x", "y")
        for doc_id, text in records
    ]
    documents_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, start, secrets",
        *[(*row, None, "x", "y") for row in records],
    )
    assert rows(redact_secrets(documents_df)) == to_multiset(*expected)
    assert redact_secrets(table(spark, DOCUMENT_SCHEMA)).isEmpty()
