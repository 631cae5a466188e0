"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CLASHING_NAMES = "size shard position lane ahead salt draw key count score words tokens start fingerprint toxic".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "12 345,6 !!! ...",
    "It's  spaced   oddly \n\n and ends in spaces  ",
    "no break   em space\u0085 next 　wide\x1c sep",
    "Straße İstanbul ΟΔΟΣ é ́x ǅ ﬁ",
    "漢字かな 한국어 हिन्दी भाषा 🙂🙂 x🙂.",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>c <|endoftext| <|ENDOFTEXT|>",
    "they'll.'s, 'd!'re? I'M\x00 nul",
    "w" * 3000,
]


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows and add the `CLASHING_NAMES` columns."""
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in CLASHING_NAMES:
        docs = docs.append_column(
            name, pa.array([f"my {name}"] * len(docs), pa.string())
        )
    return spark.createDataFrame(docs).repartition(partitions)


def generate_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Generate rows of edge-case, random and very long text with unordered IDs, including negative and large ones."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(25)),
        generate_text(rng, 60_000),
    ]
    return list(zip([*rng.sample(range(-50, 500), len(texts) - 1), 1 << 40], texts))
