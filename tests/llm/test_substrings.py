"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from chargelake.llm.reports import REMAINING_WORDS_SQL, build_repeated_passages_report
from chargelake.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_matches_table_query,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import assert_rows_equal


def reference_substring_dedup(
    rows: list[tuple[int, str]], window: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def assert_matches_reference(
    spark, rows: list[tuple[int, str]], window: int, **options
) -> None:
    actual = remove_duplicate_substrings(
        create_texts_df(spark, rows), window, **options
    ).collect()
    words = {doc_id: split_words(text) for doc_id, text in rows}
    expected = reference_substring_dedup(rows, window)
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    assert any(row.n_removed for row in actual)
    for row in actual:
        assert (
            row.n_words
            == len(words[row.doc_id])
            == len(expected[row.doc_id]) + row.n_removed
        )
        assert (
            len({p for r in row.repeats for p in range(r.start, r.end)})
            == row.n_removed
        )
        for start, end, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start:][: end - start]
            )


def test_sample_report_matches_reference_sql(spark, sample):
    assert_matches_table_query(
        build_repeated_passages_report(spark, sample),
        REMAINING_WORDS_SQL,
        sample,
        "documents",
    )


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_handles_near_matches_in_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 40)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(90)))) for doc_id in ids
    ]
    assert_matches_reference(spark, rows, window, bin_bytes=300)


def test_minimum_match_length_is_independent_of_block_alignment(spark):
    rng, rows = random.Random(0), []
    for length in (19, 20, 21):
        for offset in range(10):
            passage = generate_text(rng, length)
            for prefix_length in (offset, rng.randrange(30)):
                text = f"{generate_text(rng, prefix_length)} <{len(rows)}> {passage} </{len(rows)}>"
                rows.append((len(rows), text))
    assert_matches_reference(spark, rows, 20)


def test_common_prefix_is_extended_against_multiple_anchors(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 12)
    suffixes = [generate_text(rng, 9) for _ in range(50)]
    rows = [
        (n, f"{prefix} {rng.choice(suffixes)} {generate_text(rng, 5)}")
        for n in range(300)
    ]
    assert_matches_reference(spark, rows, 20, bin_bytes=2000)


def test_finds_maximal_repeat_at_end_of_long_text(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 75)
    filler = generate_text(rng, 200_000)
    rows = [
        (1, f"before {passage} after"),
        (2, f"{filler} {passage}"),
        (3, "ha " * 50_000),
    ]
    actual = (
        remove_duplicate_substrings(create_texts_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    repeats = [[tuple(repeat) for repeat in row.repeats] for row in actual]
    assert repeats == [[], [(200_000, 200_075, 1, 1)], [(1, 50_000, 3, 0)]]
    assert [row.text for row in actual[1:]] == [f"{filler} ", "ha "]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "x y"),
        (None, "x y"),
        (4, "x y"),
        (4, "x y"),
    ]
    rows += [(5, "\tkeep\n\nx \n y  this\n")]
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        (None, "x y", 0),
        (None, "x y", 0),
    ]
    expected += [(4, "x y", 0), (4, "", 2), (5, "\tkeep\n\nthis\n", 2)]
    deduplicated_df = remove_duplicate_substrings(
        create_texts_df(spark, rows), window_words=2
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_removed"), expected)


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_texts_df(spark, [])).collect() == []
