import random
import re

from fornada.llm.credentials import STRONG_KINDS, find_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_TOKEN = "madeUp0For1These2Tests3Only4"

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_RULES = [
    (ASSIGNMENT_PATTERN, 2, 8),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]+", 0, 32),
]


def find_strong_spans(text):
    matches = [
        (match.start(), rule_idx, match.end())
        for rule_idx, (pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (STRONG_KINDS[rule_idx], start, end) for start, rule_idx, end in sorted(matches)
    ]


def test_strong_spans_match_reference_regex_search(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n\n",
        "AKIA",
        "AB12" * 3,
    ]
    fragments += ["0a1b2c3d" * 2, "f" * 31, "passwd=x", "user=me "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, f"{FAKE_ACCESS_KEY} token={FAKE_TOKEN} " * 3000]
    rows = [*enumerate(texts), (5, texts[5]), (None, None)]
    actual = find_secrets(
        with_conflicting_columns(create_corpus_df(spark, rows), "spans", "matches")
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        strong_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in STRONG_KINDS
        ]
        assert strong_spans == find_strong_spans(dict(rows)[doc_id])


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"a lone {FAKE_TOKEN}": [],
        "user: ana, see https://example.org/help": [],
        "pwd=short pass=other": [],
        f"https://example.org/{FAKE_TOKEN} by ana@example.org": [],
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_TOKEN],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_TOKEN],
        f"{FAKE_TOKEN}{' ' * 256}{FAKE_ACCESS_KEY}": [FAKE_TOKEN, FAKE_ACCESS_KEY],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_TOKEN}": [FAKE_ACCESS_KEY],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_TOKEN}": [FAKE_ACCESS_KEY],
        "user=ana\n[other]\npwd=abc": [],
        "😀 host=db.test:5432\nuser=ana\npwd=abc": [
            "host=db.test:5432",
            "user=ana",
            "pwd=abc",
        ],
        "postgres://ana:abc@db.test:5432/shop": ["abc", "db.test:5432"],
        f"client_id: app7 secret: {FAKE_TOKEN}": [
            "client_id: app7",
            f"secret: {FAKE_TOKEN}",
        ],
    }
    spans_by_doc = dict(
        find_secrets(create_corpus_df(spark, enumerate(cases))).collect()
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            text[span["start"] : span["end"]] for span in spans_by_doc[doc_id]
        ] == expected, text
    assert {span["role"]: span["linked"] for span in spans_by_doc[10]} == {
        "endpoint": ["secret"],
        "identifier": ["secret"],
        "secret": ["endpoint", "identifier"],
    }
