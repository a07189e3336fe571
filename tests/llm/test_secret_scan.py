"""Test secret scanning against a Python regex reference, and incremental scan ledger updates.

All credentials in this file are fake.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from reelwise.sources.published import Table
from reelwise.sources.tables import small_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm import corpus

HEX_SECRET = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
FRAGMENTS = [
    *("token", "API_key", "apikey", "PassWd", "ſecret", "toKen", "=", " : ", '"', "'"),
    *(
        HEX_SECRET,
        HEX_SECRET[:23],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        "AKIA",
        "abcde",
        "x",
        " ",
        "\n",
        "é",
        "\U0001f600",
    ),
]
HISTORY_SCHEMA = "path string, revision int, text string"


def plain_findings(text: str, whole_match: bool = False) -> list[tuple]:
    spans = sorted(
        (match.start(0 if whole_match else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in spans]


def test_secret_findings_match_reference_scan(spark, medium_dir):
    expected = []
    for doc in corpus.read(medium_dir, "documents").itertuples():
        findings = plain_findings(doc.text, whole_match=True)
        counts = [
            sum(kind == rule[0] for kind, *_ in findings) for rule in REFERENCE_RULES
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, medium_dir), expected)


def test_secret_findings_span_full_assignments_and_filter_by_value_length(
    spark, output
):
    rng = random.Random(2)
    fragments = [
        *FRAGMENTS,
        "\0",
        "\r\n",
        "\t",
        "\u2028",
        "\ufeff",
        "\u0301",
        "İ",
        "\U0010ffff",
    ]
    texts = ["é token = 'madeup'", "password=short", "", None]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    corpus.documents(spark, texts).write.parquet(f"{output}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, output).collect())
    assert [row.spans for row in rows[:4]] == ["assign:2:17", "", "", ""]
    for row, text in zip(rows, texts, strict=True):
        findings = plain_findings(text or "", whole_match=True)
        counts = [
            sum(kind == rule[0] for kind, *_ in findings) for rule in REFERENCE_RULES
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        assert row[1:5] == (*counts, hashlib.sha256(spans.encode()).hexdigest())


def test_find_secrets_matches_reference_on_random_and_duplicate_texts(
    spark, output, salted_joins
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1500)] + [
        FAKE_ACCESS_KEY
    ] * 750
    texts += [
        HEX_SECRET,
        "token=token = abcdefgh",
        f"\U0001f600token={HEX_SECRET}",
        f"é {HEX_SECRET}" * 20_000,
    ]
    findings_df = find_secrets(corpus.documents(spark, texts), output, rules=BASE_RULES)
    assert_same_rows(findings_df, enumerate(map(plain_findings, texts)))


def test_redact_secrets_masks_supported_formats(spark, output):
    texts = [
        f"é token = '{HEX_SECRET}zz' and {FAKE_ACCESS_KEY}",
        "db://user:hunter22@host and http://host:8080/a@b",
        "-----BEGIN RSA PRIVATE KEY-----\neyJmadeup000.eyJmadeup000.madeupmadeupmadeup",
        "a token of thanks",
        None,
        f"\ufeff\U0001f600{HEX_SECRET}" * 50_000,
    ]
    docs_df = corpus.documents(spark, texts)
    assert collect_sorted_rows(
        redact_secrets(docs_df, output, mask="#").select("doc_id", "text")
    ) == [
        (0, "é token = '#' and #"),
        (1, "db://user:#@host and http://host:8080/a@b"),
        (2, "#\n#"),
        (3, "a token of thanks"),
        (4, None),
        (5, "\ufeff\U0001f600#" * 50_000),
    ]


def test_scans_only_new_blobs_and_rule_versions(spark, output):
    def scan(rows, rules):
        findings_df = find_secrets(
            small_table(spark, rows, HISTORY_SCHEMA),
            output,
            ["path", "revision"],
            rules,
        )
        return collect_sorted_rows(
            findings_df.select("path", "revision", "findings.kind")
        )

    ledger = Table(spark, output)
    history = [("a", 1, HEX_SECRET), ("a", 2, "clean"), ("copy", 2, HEX_SECRET)]
    expected = [("a", 1, ("hex",)), ("a", 2, ()), ("copy", 2, ("hex",))]
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == expected
    assert (ledger.version(), ledger.read().count()) == (1, 2 * 3)

    history += [("new", 3, FAKE_ACCESS_KEY), ("renamed", 3, HEX_SECRET)]
    assert scan(history, BASE_RULES) == [
        *expected,
        ("new", 3, ("access",)),
        ("renamed", 3, ("hex",)),
    ]
    assert ledger.changes(2).count() == 3

    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}")]
    assert [row for row in scan(history, stricter_rules) if row[2]] == [
        ("new", 3, ("access",))
    ]
    assert collect_sorted_rows(ledger.changes(3).groupBy("rule").count()) == [
        (stricter_rules[2].version, 3)
    ]


def test_handles_edge_case_documents_and_empty_input(spark, output):
    docs_df = corpus.make_edge_case_documents(spark).withColumn(
        "text", F.concat("text", F.lit(f" {HEX_SECRET}"))
    )
    expected = [
        (doc_id, plain_findings(f"{text} {HEX_SECRET}" * (doc_id != 1)))
        for doc_id, text in corpus.EDGE_CASE_TEXTS
    ]
    assert find_secrets(docs_df.limit(0), output).isEmpty()
    assert_same_rows(find_secrets(docs_df, output), expected)
    unmasked_df = docs_df.dropna(subset="doc_id")
    assert_same_rows(redact_secrets(docs_df, output, mask=HEX_SECRET), unmasked_df)
