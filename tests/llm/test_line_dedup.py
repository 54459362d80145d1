"""Tests the suffix array and line deduplication against a brute-force search of earlier positions."""

from collections import Counter
from itertools import takewhile
from os.path import commonprefix
from random import Random

import pytest

from pricemart.llm.line_dedup import drop_repeated_lines
from pricemart.llm.suffix_array import (
    build_suffix_array,
    compute_lcp,
    longest_earlier_repeats,
)
from tests.llm.support import documents, has_extra_columns, generate_prose
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def sequences():
    rng = Random(2)
    samples = [
        rng.choices(range(rng.choice([2, 3, 60])), k=rng.randrange(1, 25))
        for _ in range(40)
    ]
    return [
        *samples,
        [7] * 30,
        [1, 2] * 9,
        samples[0],
        samples[1][2:] + samples[2],
        [7] * 11 + [1],
    ]


@pytest.fixture(scope="module")
def array(spark, sequences):
    rows = [
        (n, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    return build_suffix_array(make_df(spark, "sequence int, at int, symbol int", rows))


def test_suffix_ranks_and_lcp_match_brute_force(array):
    ids = {
        (n, pos): rank
        for n, pos, rank in collect_rows(array.symbols, "sequence", "at", "rank")
    }
    suffixes = {
        (n, pos): [
            ids[key]
            for key in takewhile(ids.__contains__, ((n, k) for k in range(pos, 99)))
        ]
        for n, pos in ids
    }
    sorted_suffixes = sorted(suffixes.values())
    ranks = collect_rows(array.positions, "sequence", "at", "rank")
    assert ranks == Counter(
        (*key, sorted_suffixes.index(suffix)) for key, suffix in suffixes.items()
    )
    expected_lcp = {
        rank: len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for _, _, rank in ranks
        if rank
    }
    assert dict(compute_lcp(array).collect()) == {
        r: n for r, n in expected_lcp.items() if n
    }


def test_finds_repeats_across_suffix_array_blocks(array, sequences):
    suffixes = [
        (n, pos, seq[pos:])
        for n, seq in enumerate(sequences)
        for pos in range(len(seq))
    ]
    expected = [
        (
            n,
            pos,
            max(len(commonprefix([suffix, earlier])) for *_, earlier in suffixes[:i]),
        )
        for i, (n, pos, suffix) in enumerate(suffixes)
        if i
    ]
    result = longest_earlier_repeats(array, ranks_per_block=7)
    assert collect_rows(result) == Counter(repeat for repeat in expected if repeat[2])


def test_removes_later_duplicate_spans_meeting_min_length(spark):
    rng = Random(3)
    passage = generate_prose(rng, 60)
    notice = generate_prose(rng, 15)
    repeated_line = generate_prose(rng, 12)
    menu = "Home page\nAll our products\n\nContact and imprint"
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (None, f"unnamed\n{notice}", "unnamed", [(1, 2)]),
        (1, f"{menu}\nYes.\n{passage}\nEnd.", ..., []),
        (2, f"Yes.\nown\n{passage}\nEnd.\nlast", "Yes.\nown\nlast", [(2, 4)]),
        (3, menu, "", [(0, 4)]),
        (3, menu, "", [(0, 4)]),
        (
            4,
            f"{repeated_line}\n{repeated_line}\n{repeated_line}",
            repeated_line,
            [(1, 3)],
        ),
        (5, "Home page\nAll our products\nsomething else", ..., []),
        (6, f"{long_text}\n{passage}", long_text, [(30_000, 30_001)]),
        (7, None, None, []),
        (8, "", "", []),
        (9, notice, notice, []),
    ]
    input_df = documents(spark, [case[:2] for case in cases])
    result = drop_repeated_lines(input_df.withColumn("removed", input_df.doc_id))
    actual = [
        (row.doc_id, row.text, (*map(tuple, row.removed),)) for row in result.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, text if expected_text is ... else expected_text, tuple(removed))
        for doc_id, text, expected_text, removed in cases
    )
    assert has_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
