from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import decontamination, queries
from shelfcast.llm.decontamination import drop_contaminated, flag_contaminated
from tests.building import make_df
from tests.comparing import data_folder
from tests.llm.corpora import generate_edge_case_rows, generate_text, table

# Synthetic benchmark questions.
APPLES_TEMPLATE = (
    "{0} walks {3} {5} to the market with a basket of {4} apples. On the way home {1} gives away half of the apples. "
    "How many apples does {2} still carry?"
)
MARBLES_TEMPLATE = (
    "If {0} hands {2} of the red marbles to {1} and keeps {3}, who has more?"
)
QUESTION = APPLES_TEMPLATE.format("Maya", "Maya", "Maya", 3, 12, "km")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "Why do rivers bend so often?"),
    (3, "Compute 17 + 4 * 23 - 8 / 2 + 91 - 6 * 5"),
    (4, "Wie groß ist die Straße vor dem großen Schloß?"),
    (5, "Yes or no"),
    (6, None),
    (7, ""),
    (8, MARBLES_TEMPLATE.format("Maya", "Tom", 4, 9)),
    (None, "an item without any id is ignored"),
]
CONTAMINATED_TEXTS = {
    "verbatim": QUESTION,
    "upper case": QUESTION.upper(),
    "title case": QUESTION.title(),
    "respaced": QUESTION.lower().replace(" ", " |\n"),
    "other parameters": APPLES_TEMPLATE.format(
        "Omar", "Omar", "Omar", "7.5", "twenty", "miles"
    ),
    "two sets of parameters": APPLES_TEMPLATE.format(*["Li"] * 3, 1, 2, "feet")
    + APPLES_TEMPLATE.format(*["Émile"] * 3, 4, 6, "km"),
    "compound numerals": APPLES_TEMPLATE.format(
        *["Omar"] * 3, "Twenty-one", "sixty four", "miles"
    ),
    "other digits": APPLES_TEMPLATE.format(*["Omar"] * 3, "٧", "२०", "miles"),
    "two other people": MARBLES_TEMPLATE.format("Omar", "Lena", 5, 5),
    "a word added": QUESTION.replace("way home", "long way home"),
    "a part": QUESTION[:80],
    "short item": "why do rivers bend so often",
    "all numbers": BENCHMARK_ITEMS[3][1],
    "capital sharp s": BENCHMARK_ITEMS[4][1].upper(),
}
CLEAN_TEXTS = {
    "three people": APPLES_TEMPLATE.format("Omar", "Lena", "Ravi", 7, 20, "miles"),
    "one person for two": MARBLES_TEMPLATE.format("Omar", "Omar", 5, 6),
    "a few shared words": "She went to the market with a basket and came back.",
    "part of a short item": "why do rivers bend so",
    "other numbers": "Compute 1 2 3 4 5 6 7 8 9",
    "too short to tell": "Yes or no",
    "no id": BENCHMARK_ITEMS[-1][1],
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    padded_texts = [
        f"{generate_text(rng, 40)} {text} {generate_text(rng, 40)}"
        for text in [*CONTAMINATED_TEXTS.values(), *CLEAN_TEXTS.values()]
    ]
    rows = [
        *enumerate(padded_texts, start=1000),
        (1000, padded_texts[0]),
        (3000, f"{generate_text(rng, 50_000)} {QUESTION}"),
    ]
    return table(spark, [*rows, *generate_edge_case_rows(), (None, QUESTION)])


@pytest.mark.parametrize("max_broadcast", [60, 1000])
def test_flags_only_contaminated_documents_with_match_details(
    corpus, benchmark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", max_broadcast)
    case_names = dict(enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS], start=1000))
    rows = flag_contaminated(corpus, benchmark).collect()
    matches = {
        case_names.get(row.doc_id, row.doc_id): row[2:]
        for row in rows
        if row.contaminated
    }
    assert len(rows) == len(case_names) + 1 + len(generate_edge_case_rows())
    assert matches.keys() == {*CONTAMINATED_TEXTS, 3000}
    assert matches["verbatim"] == matches[3000] == (1, 1, 31, 1.0, 0)
    assert (
        matches["other parameters"]
        == matches["compound numerals"]
        == matches["other digits"]
        == (1, 1, 31, 1.0, 6)
    )


def test_heavily_templated_questions_fully_match_with_different_parameters(spark):
    # Synthetic questions and their variants.
    race_template = "{0} walks {2} {6} in {3} hours and {1} walks {4} {6} in {5} hours. Who is faster, {0} or {1}?"
    numbers = ", ".join(map(str, range(50, 62)))
    items = [
        race_template.format("Maya", "Tom", 3, 2, 5, 4, "km"),
        "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12.",
        "What is 15% of 80?",
    ]
    texts = [
        race_template.format("Omar", "Lena", 7, 3, 9, 6, "miles"),
        f"Find the median of {numbers}.",
        "What is 20% of 45?",
        race_template.format("Omar", "Omar", 7, 3, 9, 6, "miles"),
        f"a table of {numbers}",
        numbers,
    ]
    benchmark_df = make_df(spark, "item_id long, text string", list(enumerate(items)))
    rows = flag_contaminated(table(spark, enumerate(texts)), benchmark_df).collect()
    matches = {row.doc_id: row[2:] for row in rows if row.contaminated}
    assert matches == {
        0: (1, 0, 21, 1.0, 10),
        1: (1, 1, 16, 1.0, 12),
        2: (1, 2, 6, 1.0, 2),
    }


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, corpus, benchmark):
    clean_df = drop_contaminated(corpus, benchmark)
    assert clean_df.columns == corpus.columns
    assert clean_df.count() == len(CLEAN_TEXTS) + len(generate_edge_case_rows())
    assert drop_contaminated(corpus, benchmark.limit(0)).count() == corpus.count() - 1


def test_job_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    data_dir = data_folder("sf0.01")
    items = [
        text.upper()
        for text in pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]
        for doc in docs
        if any(map(doc["text"].upper().__contains__, items))
    }
    flagged_df = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert expected and {row.doc_id for row in flagged_df.collect()} == expected
