"""Tests for credential detection and redaction. All keys, passwords and addresses here are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from daybook.llm.credentials import MAX_LINK_DISTANCE, find_secrets, redact_secrets
from daybook.llm.queries import secret_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.rows import tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
FAKE_OPAQUE_SECRET = "MadeUp/0" * 5

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_strong_spans(text):
    """Compute the expected strong spans by matching each plain regex and dropping matches that are too short."""
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_strong_spans_match_reference_implementation(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "apikey",
        "paſſwd",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN[:23],
        "Z" * 8,
    ]
    fragments += [*"==:  \"'😀é\na"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "secret=token : abcdefgh", f"{FAKE_HEX_TOKEN} " * 3000]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = reference_strong_spans(text)
        assert [
            span for span in row.spans.split(",") if re.match("assign|access|hex", span)
        ] == expected
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        kinds = [span.partition(":")[0] for span in expected]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "pwd=abc": [],
        "user=ann, see https://db.invalid": [],
        f"{FAKE_OPAQUE_SECRET} from https://files.invalid": [],
        "mailto:ann@mail.invalid https://mail.invalid": [],
        "😀 user=ann;pwd=abc": ["user=ann", "pwd=abc"],
        "192.0.2.1:22 password: abc": ["192.0.2.1:22", "password: abc"],
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_SECRET}": [
            FAKE_ACCESS_KEY,
            FAKE_OPAQUE_SECRET,
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_SECRET}": [FAKE_ACCESS_KEY],
        "[one]\nuser=ann\n[two]\npwd=abc\nhost=db.invalid": [
            "pwd=abc",
            "host=db.invalid",
        ],
        "postgres://ann:abc@db.invalid/shop": ["ann", "abc"],
        f"user=ann{' ' * MAX_LINK_DISTANCE}pwd=abc": ["user=ann", "pwd=abc"],
        f"user=ann{' ' * (MAX_LINK_DISTANCE + 1)}pwd=abc": [],
    }
    rows = find_secrets(make_corpus(spark, list(cases))).collect()
    assert {
        row.text: [row.text[span.start : span.end] for span in row.spans]
        for row in rows
    } == cases


def test_interval_join_matches_brute_force_comparison(spark):
    rng = Random(2)
    fragments = ["pin=1", "uid=7", "x" * 9, "y", "\n\n"]
    texts = [" ".join(rng.choices(fragments, [2, 2, 9, 9, 1], k=400)) for _ in range(9)]
    for row in find_secrets(make_corpus(spark, texts), reach=25).collect():
        secrets, usernames = (
            [match.span() for match in re.finditer(pattern, row.text)]
            for pattern in ("pin=1", "uid=7")
        )
        pairs = [
            sorted([secret, username]) for secret in secrets for username in usernames
        ]
        linked_pairs = [
            (a, b)
            for a, b in pairs
            if b[0] - a[1] <= 25 and "\n\n" not in row.text[a[1] : b[0]]
        ]
        assert [(span.start, span.end) for span in row.spans] == sorted(
            {bounds for pair in linked_pairs for bounds in pair}
        )


def test_redaction_changes_only_secrets(spark):
    redactions = {
        f'\ufeff😀 token = "{FAKE_HEX_TOKEN}"\ufeff é': '\ufeff😀 token = "<redacted>"\ufeff é',
        f"{FAKE_HEX_TOKEN}{FAKE_ACCESS_KEY}": "<redacted>",
        f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_SECRET}.": "<redacted> and <redacted>.",
        "user=ann pwd=abc\n" * 5000: "user=<redacted> pwd=<redacted>\n" * 5000,
    }
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "pwd=abc", *redactions]),
        *[(n, text) for n in (None, 9) for text in redactions],
    ]
    documents = with_conflicting_columns(make_corpus(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    redacted = redact_secrets(documents, length_column="n_chars")

    expected = make_corpus(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    )
    assert tuples(redacted, "doc_id", "text", "n_chars") == tuples(
        expected.withColumn("n", F.length("text"))
    )
    assert redacted.dtypes == documents.dtypes
    rescanned = find_secrets(redacted)
    assert rescanned.where("size(spans) > 0").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(rescanned)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_secrets(make_corpus(spark, [])).collect()
        == redact_secrets(make_corpus(spark, [])).collect()
        == []
    )
