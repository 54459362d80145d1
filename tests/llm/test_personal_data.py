"""Tests PII seed detection against a reference implementation, and bootstrapping on known contexts.

All addresses, numbers and codes are synthetic.
"""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricemart.llm import personal_data
from pricemart.llm.personal_data import (
    LEARNED_KIND,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import documents, has_extra_columns, generate_prose

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- ()_\né٣0",
    "a",
    "b.c",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "4111111111111111",
    "+1 555",
]


def find_reference_seeds(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 13 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seeds_match_reference_implementation(text):
    actual = [
        mention[:3]
        for mention in personal_data._extract_mentions(text)
        if mention[0] != LEARNED_KIND
    ]
    assert sorted(actual) == sorted(find_reference_seeds(text))


@pytest.mark.parametrize("run", ["a", "7", "7.", "+1", "a@", "0 "])
def test_scans_long_repetitive_input_in_linear_time(run):
    assert [*personal_data._extract_mentions(run * 30_000 + " x 10.0.0.1")]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [f"Reach me at user{n}@example.org" for n in range(12)]
    texts += [f"Reach me at desk-{n}000" for n in range(4)]
    texts += [f"Badge: desk-{n}000" for n in range(4)]
    texts += [f"Badge: user{n}@example.org" for n in range(6)]
    texts += [f"Model number X-{n}0000 is sold out" for n in range(60)]
    texts += ["Model number 192.0.2.1"] * 30
    cases = {
        100: "é Badge: zz-98765.",
        101: "Elsewhere ZZ-98765 turns up",
        102: f"{generate_prose(Random(1), 100_000)} 4111 1111 1111 1111",
        103: "1.2.3.4@example.org",
        104: None,
        105: "",
        None: "+1 (555) 010-9999",
    }
    return documents(spark, [*enumerate(texts, 200), *cases.items(), (101, cases[101])])


def test_bootstrapping_iteratively_finds_new_identifiers(corpus):
    result = find_personal_data(corpus.withColumn("spans", corpus.doc_id))
    rows = result.collect()
    mentions = {
        row.doc_id: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in rows
    }
    assert len(rows) == corpus.count() and has_extra_columns(result)
    assert mentions[212] == [(LEARNED_KIND, "desk-0000")]
    assert mentions[100] == [(LEARNED_KIND, "zz-98765")] and mentions[101] == [
        (LEARNED_KIND, "ZZ-98765")
    ]
    assert mentions[102] == [("card", "4111 1111 1111 1111")]
    assert mentions[103] == [("email", "1.2.3.4@example.org"), ("ip", "1.2.3.4")]
    assert mentions[None] == [("phone", "+1 (555) 010-9999")]
    assert not any(mentions[doc_id] for doc_id in [104, 105, *range(226, 286)])


def test_redaction_replaces_overlapping_spans_once(corpus):
    texts = dict(
        redact_personal_data(corpus, min_confidence=1)["doc_id", "text"].collect()
    )
    assert (texts[200], texts[103], texts[104], texts[105]) == (
        "Reach me at [email]",
        "[email]",
        None,
        "",
    )
    assert texts[212] == "Reach me at desk-0000"


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
