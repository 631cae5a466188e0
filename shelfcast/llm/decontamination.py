"""Benchmark decontamination by template matching, using only Spark SQL functions.

"Maya walks 3 km" and "Omar walks 12 miles" are the same question with different parameters. Both normalize to
the template `<name> walks <number> <unit>`. Sliding windows of template tokens are joined to the benchmark's
windows by hash. A match is accepted if it shares literal tokens as well as placeholders, and the placeholders
are substituted consistently: a name that replaces Maya must do so throughout and replace no other name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rows import union_by_name
from shelfcast.llm.frames import select_id_and_text, exclude_docs
from shelfcast.session import materialise

# The suffix of a compound numeral such as "twenty-five", which must map to a single placeholder like "25".
_ONES_SUFFIX_PATTERN = (
    r"(?i:(?<=ty)(?<=twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety)"
    r"[\s-]++(?:one|two|three|four|five|six|seven|eight|nine)(?![\p{L}\p{M}]))"
)
# A word, a number with its separators, or a unit symbol.
TOKEN_PATTERN = (
    r"\p{L}[\p{L}\p{M}]*"
    + _ONES_SUFFIX_PATTERN
    + r"?|\p{Nd}++(?:[.,]\p{Nd}++)*+|[\p{Sc}%°]"
)
PLACEHOLDERS = NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons pint pints cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees
    % percent ° degree degrees""".split()
# Words that are capitalized because they start a sentence and should not be treated as names.
SENTENCE_OPENERS = """the an this that these those there each every all some if when while after before then in on at
    for from with by to how what which who why where is are was were do does did can find compute calculate solve
    let given suppose""".split()

MIN_ITEM_TOKENS = 5
# Placeholders with at most one literal token would match any table or list of names.
MIN_LITERAL_TOKENS = 2
MAX_BROADCAST_KEYS = 4_000_000


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return one row per pair of document and `benchmark` item (`item_id`, `text`) sharing a token window.

    `item_tokens` is the item's length, `matched_tokens` counts its tokens in shared windows, and `changed_slots`
    counts those matched only with a different value. Matching ignores case and punctuation. Items shorter than
    `window` must match in full. Items with a null id are skipped, as are those with fewer than `MIN_ITEM_TOKENS`
    tokens, which are too short to be distinctive.

    Matches at the same alignment form one occurrence of the item, which must contain at least `MIN_LITERAL_TOKENS`
    literal tokens in total. When the item repeats a value, or the document repeats a name, at least
    `min_consistency` of the repeats must map to the same value on the other side. If an occurrence fails either
    check, only its verbatim windows count.
    """
    items = _tokenize(
        benchmark.filter(F.col("item_id").isNotNull()).select("item_id", "text")
    )
    items = items.withColumns(
        {
            "item_tokens": F.size("words"),
            "width": F.least(F.size("words"), F.lit(window)),
        }
    )
    only_placeholders = F.col("is_template") & F.forall(
        "shape", lambda token: token.isin(*PLACEHOLDERS)
    )
    item_windows = materialise(
        _hash_windows(
            items.filter(F.col("item_tokens") >= MIN_ITEM_TOKENS),
            "item_id",
            "item_tokens",
        )
        .withColumn("only_slots", only_placeholders)
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )
    counts_by_width = dict(item_windows.groupBy(F.size("shape")).count().collect())

    tokenized_docs = _tokenize(select_id_and_text(docs)).withColumn(
        "width", F.explode(F.lit(sorted(counts_by_width) or [window]))
    )
    doc_windows = _hash_windows(tokenized_docs, "doc_id").select(
        "doc_id", "start", "key", "values"
    )
    n_passes = sum(counts_by_width.values()) // MAX_BROADCAST_KEYS + 1

    def find_candidate_windows(pass_index: int) -> DataFrame:
        """Scan the documents against one broadcast-sized bucket of keys, so only matching windows are shuffled."""
        keys = (
            item_windows.select("key")
            .filter(F.pmod("key", F.lit(n_passes)) == pass_index)
            .distinct()
        )
        return materialise(doc_windows.join(F.broadcast(keys), "key", "left_semi"))

    window_pairs = _join_windows(
        union_by_name(map(find_candidate_windows, range(n_passes))), item_windows
    )
    return _consistent_coverage(
        materialise(_align_tokens(window_pairs)), min_consistency
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
    **match_options,
) -> DataFrame:
    """Flag a document as `contaminated` if it matches at least `min_coverage` or `min_tokens` of any item.

    `n_items` counts those items. `item_id`, `matched_tokens`, `coverage` and `changed_slots` describe the item with
    the highest coverage, breaking ties by smallest id. Null and empty texts are never flagged, and the output is
    deduplicated by `doc_id`. `match_options` is forwarded to `find_benchmark_matches`.
    """
    matches = _find_contaminated_matches(
        docs, benchmark, min_coverage, min_tokens, **match_options
    )
    match_details = F.struct("item_id", "matched_tokens", "coverage", "changed_slots")
    best_matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by(match_details, F.struct(-F.col("coverage"), "item_id")).alias("best"),
    )
    flagged = (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(best_matches, "doc_id", "left")
    )
    report = flagged.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "best.*",
    )
    return report.fillna(0, ["n_items", "matched_tokens", "coverage", "changed_slots"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
    **match_options,
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, preserving all columns."""
    return exclude_docs(
        docs,
        _find_contaminated_matches(
            docs, benchmark, min_coverage, min_tokens, **match_options
        ),
    )


def _find_contaminated_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float,
    min_tokens: int,
    **match_options,
) -> DataFrame:
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    matches = find_benchmark_matches(docs, benchmark, **match_options).withColumn(
        "coverage", coverage
    )
    return matches.filter(
        (coverage >= min_coverage) | (F.col("matched_tokens") >= min_tokens)
    )


def _tokenize(df: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase `words` and a parallel array of `template` tokens."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & ~word.isin(SENTENCE_OPENERS)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        # Cheap comparisons skip the regexes for most words: ":" follows "9", and non-ASCII digits start at U+0660.
        starts_with_digit = ((word < ":") | (word >= "\u0660")) & word.rlike(r"^\p{Nd}")
        is_number = (
            starts_with_digit
            | word.isin(NUMBER_WORDS)
            | word.contains("ty") & word.rlike(r"[\s-]")
        )
        return (
            F.when(is_number, NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        df.withColumn(
            "tokens",
            F.regexp_extract_all(
                F.replace("text", F.lit("ß"), F.lit("ss")), F.lit(TOKEN_PATTERN), 0
            ),
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", to_template_token))
        .drop("text", "tokens")
    )


def _hash_windows(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return two rows per sliding window of `width` tokens: one keyed by its words and one by its template.

    Token hashes are precomputed so that overlapping windows don't rehash the same token.
    """
    last_start = F.size("words") - F.col("width") + 1
    window_words = F.slice("words", "start", "width")
    window_template = F.slice("template", "start", "width")
    hashes = F.expr(
        "transform(if(is_template, template, words), token -> xxhash64(token))"
    )
    key = F.xxhash64(F.slice("hashes", "start", "width"), "is_template")
    return (
        df.withColumn("is_template", F.explode(F.lit([False, True])))
        .withColumn("hashes", hashes)
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start))),
        )
        .select(
            *passthrough_cols,
            "is_template",
            "start",
            key.alias("key"),
            window_words.alias("values"),
            window_template.alias("shape"),
        )
    )


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to benchmark item windows on their hash key.

    Placeholder-only windows are joined only at alignments found by other windows. They cannot be accepted anywhere
    else, and joining on the key alone would cross join every table of numbers with every list of numbers in the
    benchmark.
    """
    anchor_matches = doc_windows.join(item_windows.filter("NOT only_slots"), "key")
    occurrences = anchor_matches.selectExpr(
        "doc_id", "item_id", "start - item_start AS alignment"
    ).distinct()
    placeholder_windows = occurrences.join(item_windows.filter("only_slots"), "item_id")
    placeholder_windows = placeholder_windows.withColumn(
        "start", F.col("alignment") + F.col("item_start")
    ).drop("alignment")
    return anchor_matches.unionByName(
        doc_windows.join(placeholder_windows, ["doc_id", "start", "key"])
    )


def _align_tokens(window_pairs: DataFrame) -> DataFrame:
    """Return one row per matched token of each occurrence, with its item (`expected`) and document (`found`) values."""
    tokens = window_pairs.select(
        "*", F.posexplode("values").alias("step", "found")
    ).selectExpr(
        "doc_id",
        "item_id",
        "item_tokens",
        "start - item_start AS alignment",
        "item_start + step AS place",
        "item_values[step] AS expected",
        "nullif(shape[step], item_values[step]) AS slot",
        "found",
        "is_template",
    )
    return tokens.groupBy(*tokens.columns[:-1]).agg(
        F.expr("NOT every(is_template)").alias("is_verbatim")
    )


def _consistent_coverage(tokens: DataFrame, min_consistency: float) -> DataFrame:
    pair_keys = ["doc_id", "item_id", "item_tokens"]
    occurrence_keys = [*pair_keys, "alignment"]
    # Distinct numbers or units may map to the same value, but names must map one-to-one.
    bidirectional_pairs = F.expr(
        "stack(2, true, expected, found, false, found, expected) AS (in_item, value, partner)"
    )
    mentions = (
        tokens.filter("slot IS NOT NULL")
        .select("*", bidirectional_pairs)
        .filter(f"in_item OR slot = '{NAME}'")
    )
    substitutions = mentions.groupBy(*occurrence_keys, "in_item", "value", "partner")
    repeat_counts = (
        substitutions.agg(F.count_distinct("place").alias("count"))
        .groupBy(*occurrence_keys, "in_item", "value")
        .agg(
            (F.sum("count") - 1).alias("repeats"),
            (F.max("count") - 1).alias("agreeing"),
        )
    )
    consistency = repeat_counts.groupBy(*occurrence_keys).agg(
        (F.sum("agreeing") >= F.sum("repeats") * min_consistency).alias("holds")
    )
    literal_counts = (
        tokens.filter("slot IS NULL")
        .groupBy(*occurrence_keys)
        .agg(F.count_distinct("place").alias("literals"))
    )
    checked_tokens = tokens.join(consistency, occurrence_keys, "left").join(
        literal_counts, occurrence_keys, "left"
    )
    valid_tokens = checked_tokens.filter(
        f"is_verbatim OR (literals >= {MIN_LITERAL_TOKENS} AND holds IS NOT FALSE)"
    )
    positions = valid_tokens.groupBy(*pair_keys, "place").agg(
        F.expr("every(found <> expected)").alias("changed")
    )
    return positions.groupBy(*pair_keys).agg(
        F.count("*").alias("matched_tokens"),
        F.count_if("changed").alias("changed_slots"),
    )
