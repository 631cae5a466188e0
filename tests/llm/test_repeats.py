from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelfcast.llm.repeats import deduplicate_passages
from tests.llm.corpora import generate_edge_case_rows, generate_text, table


def find_repeats_brute_force(rows: list[tuple], length: int) -> dict[int, tuple]:
    """Return (repeated word count, removed word positions, remaining words) for each document.

    Every occurrence of a repeated window except the first is removed.
    """
    words = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    window_occurrences = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id in sorted(words):
        for start in range(len(words[doc_id]) - length + 1):
            window_occurrences[tuple(words[doc_id][start : start + length])].append(
                (doc_id, start)
            )
    for occurrences in window_occurrences.values():
        for index, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + length))
            removed[doc_id].update(range(start, start + length) if index else [])
    return {
        doc_id: (
            len(repeated[doc_id]),
            removed[doc_id],
            [w for pos, w in enumerate(doc_words) if pos not in removed[doc_id]],
        )
        for doc_id, doc_words in words.items()
    }


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, seed_words: int
) -> None:
    actual = deduplicate_passages(table(spark, rows), length, seed_words).collect()
    expected = find_repeats_brute_force(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        removed = {
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        }
        assert (row.repeated_words, removed, row.text.encode().split()) == expected[
            row.doc_id
        ]
        assert (row.removed_words, row.has_repeats) == (
            len(removed),
            row.repeated_words > 0,
        )


@pytest.fixture(scope="module", params=[10_000, 23], ids=["few parts", "many parts"])
def session(spark, request):
    """Vary the Arrow batch size. Small batches split most runs of matching suffixes across suffix array chunks."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("length, seed_words", [(9, 3), (12, 1), (7, 7)])
def test_matches_brute_force_on_small_vocabulary_with_many_near_matches(
    session, length, seed_words
):
    rng = random.Random(length)
    words = ["a", "a", "a", "ab", "ab", "a\x01"]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(session, rows, length, seed_words)


def test_matches_brute_force_on_shared_passages_periodic_texts_and_duplicates(session):
    rng = random.Random(5)
    shared = generate_text(rng, 70)
    at_threshold = generate_text(rng, 50)
    too_short = generate_text(rng, 49)
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))}\n{shared}  {generate_text(rng, rng.randint(0, 60))}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for passage in (at_threshold, at_threshold, too_short, too_short)
    ]
    texts += [texts[0]] * 30 + [
        "la " * 500,
        "one two three " * 200,
        f"{too_short} stop {generate_text(rng, 9)} {too_short} stop",
    ]
    unique_doc = (5000, generate_text(rng, 200))
    assert_matches_brute_force(
        session,
        [
            *generate_edge_case_rows(),
            *enumerate(texts, start=1000),
            unique_doc,
            unique_doc,
            (1000, texts[0]),
        ],
        50,
        16,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (2, " keep\tthis: é b\nc  and\n\nthat "),
        (1, "é b c"),
        (3, "\né  b\n"),
        (None, "é b c"),
    ]
    texts = {
        row.doc_id: row.text
        for row in deduplicate_passages(table(spark, rows), 3, 2).collect()
    }
    assert texts == {1: "é b c", 2: " keep\tthis: and\n\nthat ", 3: "\né  b\n"}
