"""Read staged files as numbered lines, audit them, and load each file exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rows import ROWS_PER_BLOCK, union_by_name, with_row_number
from shelfcast.session import cached
from shelfcast.sources.bronze import to_bronze, bronze_schema
from shelfcast.sources.feeds import Feed
from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import STAGED_LINES
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse

FILE_KEY = ["file_name", "feed"]
OUTCOMES = ("skipped", "accepted", "rejected")
# Commit metadata keys on a bronze table: the last staged-file load and the last staged-lines micro-batch.
LAST_LOAD = "last_load"
LAST_STREAMED = "staged_lines"


def read_landed_lines(landing: Location) -> DataFrame:
    """Read the text files under `landing/<feed>/` as staged lines.

    Large files are split across tasks, and line numbers are consecutive across the splits.
    """
    root = landing.absolute()
    raw_lines = landing.spark.read.text(root, recursiveFileLookup=True).selectExpr(
        "value AS raw_line",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "convert_timezone('UTC', CAST(_metadata.file_modification_time AS timestamp_ntz)) AS landed_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS read_order",
    )
    with_file_name = raw_lines.withColumn(
        "file_name", F.substr("path", F.lit(len(root) + 2))
    )
    numbered_lines = with_row_number(
        with_file_name, ["file_name"], F.col("split"), "read_order", "line_no"
    )
    return numbered_lines.withColumn(
        "feed", F.substring_index("file_name", "/", 1)
    ).select(STAGED_LINES.schema.names)


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the quarantine table for a feed's rejected lines."""
    return warehouse.table("bronze", f"{feed.name}_quarantine")


def load_feed(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, load_prefix: str = "load"
) -> DataFrame:
    """Load the feed's new files from `lines` and return all bronze rows that came from staged files.

    Each load ID consists of `load_prefix` and a sequence number. A load first logs its files, then writes
    their rejected and accepted lines under that ID. If the previous load is incomplete, it is finished
    first. After a reload truncates bronze, all files are treated as new.
    """
    lines = lines.filter(F.col("feed") == feed.name)
    load_log = warehouse.table("meta", f"{feed.name}_files_loaded")
    bronze = warehouse.declared(feed.target)
    if LAST_STREAMED in bronze.marks():
        raise RuntimeError(
            f"a stream loads the staged files of {bronze.location.path}, so they could load twice"
        )
    bronze.create(bronze_schema(feed.target))
    epoch_metadata = {"bronze": bronze.position()[0]}

    def complete_load(load_id: str) -> None:
        with cached(
            feed.classify(
                lines.join(load_log.read_slice(load_id), "file_name", "left_semi")
            )
        ) as classified:
            get_quarantine_table(warehouse, feed).put_slice(
                load_id, feed.rejected(classified)
            )
            bronze.put_slice(
                load_id,
                to_bronze(feed.accepted(classified), feed.target, load_id),
                {LAST_LOAD: load_id},
            )

    if load_log.exists() and load_log.marks() != epoch_metadata:
        get_quarantine_table(warehouse, feed).clear()
        load_log.clear()
    started_loads = load_log.slice_names()
    if started_loads and started_loads[-1] != bronze.marks().get(LAST_LOAD):
        complete_load(started_loads[-1])
    new_files = lines.select("file_name").distinct()
    if started_loads:
        new_files = new_files.join(load_log.read(), "file_name", "left_anti")
    if not started_loads or not new_files.isEmpty():
        load_id = f"{load_prefix}-{len(started_loads) + 1}"
        load_log.put_slice(load_id, new_files, epoch_metadata)
        complete_load(load_id)
    return read_staged_rows(warehouse, feed)


def read_staged_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the rows of a feed's bronze table that came from staged lines."""
    return warehouse.declared(feed.target).read().filter("line_no IS NOT NULL")


def audit_files(
    lines: DataFrame, feeds: Sequence[Feed], lines_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Count each file's lines by outcome. For duplicate files, `copy_of` names the earliest identical file."""
    outcomes = union_by_name(
        feed.classify(lines).select(*FILE_KEY, "outcome") for feed in feeds
    )
    counts = outcomes.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        *(F.expr(f"count_if(outcome = '{name}') AS n_{name}") for name in OUTCOMES),
    )
    files = _compute_file_digests(
        lines.filter(F.col("feed").isin([feed.name for feed in feeds])), lines_per_block
    )
    originals = files.groupBy("feed", "content").agg(
        F.expr("min((landed_at, file_name)).file_name AS original")
    )
    duplicate_lookup = files.join(originals, ["feed", "content"]).selectExpr(
        *FILE_KEY, "nullif(original, file_name) AS copy_of"
    )
    return counts.join(duplicate_lookup, FILE_KEY)


def _compute_file_digests(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return each file's landing time and an order-sensitive 120-bit digest of its lines.

    Each line is hashed with its position and the hashes are summed. Addition is commutative, so
    a file never has to be collected into a single task.
    """
    hashed = lines.select(
        *FILE_KEY,
        "line_no",
        "landed_at",
        F.unhex(F.sha2("raw_line", 256)).alias("line_hash"),
    )
    numbered = with_row_number(
        hashed,
        FILE_KEY,
        F.expr(f"line_no div {lines_per_block}"),
        "line_no",
        "position",
    )
    digests = numbered.withColumn(
        "digest", F.expr("sha2(concat(line_hash, binary(string(position))), 256)")
    )
    hash_sums = (
        F.expr(f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28,0)))")
        for start in (1, 16)
    )
    return digests.groupBy(*FILE_KEY).agg(
        F.min("landed_at").alias("landed_at"), F.array(*hash_sums).alias("content")
    )
