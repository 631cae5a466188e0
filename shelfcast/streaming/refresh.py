"""Derived table definitions and their incremental refresh.

Each table commits its input progress atomically with its rows. Progress is tracked by file and load, never by
timestamp. A refresh reads the rows added since that commit and recomputes the affected days or series. If an
input has changed other than by appending, the table is fully rebuilt. Batch jobs, streams and the nightly run
all use this module, so they can alternate on the same warehouse.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import DayNumber, is_in_days, date_from_day_number
from shelfcast.functions.keys import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    anti_join_null_safe,
    all_not_null,
    join_null_safe,
    semi_join_null_safe,
)
from shelfcast.functions.rows import (
    MAX_BROADCAST_ROWS,
    repartition_evenly,
    estimate_key_skew,
    union_by_name,
)
from shelfcast.operators.anomalies import BASELINE_ROWS, STDDEV_ROWS, baseline_anomalies
from shelfcast.operators.calendar import join_calendar
from shelfcast.operators.cover import DEMAND_ROWS, days_of_cover
from shelfcast.operators.features import (
    WEEK_ROWS,
    demand_features,
    feature_days_from_silver,
)
from shelfcast.operators.inventory import inventory_position
from shelfcast.operators.ledger import series_days
from shelfcast.operators.orders import otif_lines
from shelfcast.operators.promotions import build_promo_coverage
from shelfcast.operators.sales import aggregate_daily_sales, selling_days
from shelfcast.operators.stockouts import stockout_days
from shelfcast.session import cached, run_in_parallel, measured, materialise
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    CALENDAR,
    ORDERS,
    PROMOTIONS,
    SALES,
    SNAPSHOTS,
    TableSpec,
)
from shelfcast.sources.tables import CommitMetadata, Table
from shelfcast.sources.warehouse import Warehouse

# Days to scan per lookback row. This is enough to fill the window for most series.
DAYS_PER_ROW = 3
_DAY_COLUMNS = {SNAPSHOTS: "as_of_date", CALENDAR: "d"}
_REFRESH_LOCKS: dict[str, threading.Lock] = {}


@dataclass(frozen=True, eq=False)
class DerivedTable:
    """A table computed by `build` from the tables in `reads` and partitioned by `day`.

    `update` applies incremental changes, `lag_minutes` is the maximum target lag, and `control` is the
    column summed as a control total to validate the contents.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    reads: tuple[TableSpec | DerivedTable, ...]
    update: Callable[[ChangeSet], None]
    lag_minutes: int
    control: str
    day: str = "d"

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name)

    def lineage(self) -> list[TableSpec | DerivedTable]:
        """Return all direct and transitive dependencies."""
        upstream = [
            source
            for dep in self.reads
            if isinstance(dep, DerivedTable)
            for source in dep.lineage()
        ]
        return list(dict.fromkeys([*upstream, *self.reads]))

    def sources(self) -> list[TableSpec]:
        """Return the source fact and dimension tables in `lineage`."""
        return [dep for dep in self.lineage() if isinstance(dep, TableSpec)]

    def progress(self, inputs: Inputs) -> dict:
        """Return the commit metadata the table will have once it is up to date."""
        return {spec.name: inputs.progress(spec) for spec in self.sources()}

    def is_current(self, inputs: Inputs, warehouse: Warehouse) -> bool:
        metadata = self.table(warehouse).marks()
        return bool(metadata) and metadata == self.progress(inputs)


@dataclass(frozen=True)
class ChangeSet:
    """Source rows `added` since a derived table's last write, and the metadata (`marks`) to commit with them."""

    derived: DerivedTable
    table: Table
    inputs: Inputs
    warehouse: Warehouse
    added: Mapping[TableSpec, DataFrame]
    marks: CommitMetadata

    def read(
        self,
        source: TableSpec | DerivedTable,
        days: Collection[DayNumber] | None = None,
    ) -> DataFrame:
        """Read a table, filtered to `days` where supported. Other tables are read in full."""
        if isinstance(source, DerivedTable):
            table = source.table(self.warehouse)
            return table.read() if days is None else table.read_days(days)
        df = self.inputs.table(source)
        day_col = _DAY_COLUMNS.get(source)
        return (
            df.filter(is_in_days(day_col, days)) if day_col and days is not None else df
        )

    def touched(self) -> DataFrame:
        """Return the day and series keys affected by the added rows. Calendar rows contribute only the day."""
        key_selectors = {
            SALES: lambda df: df.selectExpr("to_date(txn_ts) AS d", *SERIES_KEY),
            SNAPSHOTS: lambda df: df.selectExpr("as_of_date AS d", *SERIES_KEY),
            PROMOTIONS: lambda df: build_promo_coverage(
                df, self.inputs.calendar
            ).select(*SERIES_DAY_KEY),
            CALENDAR: lambda df: df.select("d"),
        }
        return union_by_name(key_selectors[spec](df) for spec, df in self.added.items())


def refresh(
    inputs: Inputs, warehouse: Warehouse, targets: Sequence[DerivedTable]
) -> None:
    """Refresh `targets` and their upstream tables. An interrupted refresh resumes where it left off."""
    required = dict.fromkeys(
        table for target in targets for table in (*target.lineage(), target)
    )
    pending = [table for table in required if isinstance(table, DerivedTable)]
    with _REFRESH_LOCKS.setdefault(warehouse.root.absolute(), threading.Lock()):
        inputs = inputs.afresh()
        run_in_parallel(
            warehouse.spark,
            inputs.progress,
            [table for table in required if isinstance(table, TableSpec)],
        )
        while pending:
            ready = [
                derived for derived in pending if not set(derived.reads) & set(pending)
            ]
            run_in_parallel(
                warehouse.spark,
                lambda derived: _refresh_table(derived, inputs, warehouse),
                ready,
            )
            pending = [derived for derived in pending if derived not in ready]


def get_changes_since(
    table: Table, derived: DerivedTable, inputs: Inputs, warehouse: Warehouse
) -> ChangeSet:
    """Return the input rows added since a derived table version. Inputs with non-append changes map to None."""
    committed = table.marks()
    current = derived.progress(inputs)
    changed_sources = [
        spec
        for spec in derived.sources()
        if committed.get(spec.name) != current[spec.name]
    ]
    added = {
        spec: inputs.added_since(spec, committed.get(spec.name))
        for spec in changed_sources
    }
    return ChangeSet(derived, table, inputs, warehouse, added, current)


def _refresh_table(derived: DerivedTable, inputs: Inputs, warehouse: Warehouse) -> None:
    change = get_changes_since(
        derived.table(warehouse).pinned(), derived, inputs, warehouse
    )
    if any(df is None for df in change.added.values()):
        change.table.replace(
            derived.build(*map(change.read, derived.reads)), change.marks, derived.day
        )
    elif change.added:
        derived.update(change)


def _merge_added_rows(
    change: ChangeSet, combine: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Transform only the added rows, using `combine` to merge them into any existing day partitions."""
    with cached(change.derived.build(*change.added.values())) as new_df:
        days = change.table.days_beside(new_df)
        day_exists = is_in_days(
            change.derived.day, set(days) & set(change.table.days())
        ).eqNullSafe(True)
        merged_df = combine(
            union_by_name([change.table.read_days(days), new_df.filter(day_exists)])
        )
        change.table.rewrite_days(
            days, union_by_name([merged_df, new_df.filter(~day_exists)]), change.marks
        )


def _recompute_days(change: ChangeSet) -> None:
    """Recompute the affected day partitions. Only valid for tables whose days are independent."""
    days = change.table.days_beside(change.touched())
    df = change.derived.build(
        *(change.read(source, days) for source in change.derived.reads)
    )
    change.table.rewrite_days(days, df, change.marks)


def _recompute_series(
    change: ChangeSet,
    look_back: int,
    steps: Callable[[ChangeSet, Collection[int]], DataFrame],
) -> None:
    """Recompute each affected series from its earliest changed day, for tables that use per-series windows.

    A row depends on at most `look_back` preceding rows, which `steps` reads for the given days. Inputs are
    filtered before aggregation: most series need only recent days, and only sparse series need full history.
    """
    table, affected = change.table, change.touched()
    if CALENDAR in change.added:
        affected = union_by_name(
            [affected, change.read(DAILY, table.days_beside(change.added[CALENDAR]))]
        )
    if CALENDAR in change.derived.reads:
        affected = join_calendar(affected, change.inputs.calendar)
    with measured(
        affected.filter(all_not_null("d"))
        .groupBy(*SERIES_KEY)
        .agg(F.min("d").alias("d"))
    ) as changed:
        first_days = table.days_beside(changed)
        if not first_days:
            table.mark(change.marks)
            return
        min_day = min(first_days)
        scan_days = DAYS_PER_ROW * look_back
        broadcast = changed.count() <= MAX_BROADCAST_ROWS
        starts = changed.withColumnRenamed("d", "redo_from")
        needs_recompute = F.col("d") >= F.col("redo_from")
        history = steps(
            change,
            {day - offset for day in first_days for offset in range(1, scan_days + 1)},
        )
        with measured(
            _find_lookback_start(starts, history, look_back, broadcast)
        ) as bounds, ExitStack() as stack:
            is_sparse = F.col("read_from").isNull()

            def read_filtered(source: TableSpec | DerivedTable) -> DataFrame:
                df = change.read(source)
                day = F.col(_DAY_COLUMNS.get(source, "d"))
                if source is CALENDAR:
                    return df
                is_recent = day >= date_from_day_number(min_day - scan_days)
                is_needed = is_sparse | (day >= F.col("read_from"))
                older = semi_join_null_safe(
                    df.filter(~is_recent), bounds, SERIES_KEY, broadcast, is_sparse
                )
                recent = semi_join_null_safe(
                    df.filter(is_recent), bounds, SERIES_KEY, broadcast, is_needed
                )
                # Builds count their input before reading it, so persist it to avoid repeating a full scan or shuffle.
                if broadcast:
                    return union_by_name([recent, stack.enter_context(cached(older))])
                return materialise(union_by_name([recent, older]))

            built = change.derived.build(
                *map(read_filtered, change.derived.reads)
            ).filter(F.col("d") >= date_from_day_number(min_day))
            recomputed = join_null_safe(
                built,
                F.broadcast(starts) if broadcast else starts,
                SERIES_KEY,
                "inner",
                needs_recompute,
            )
            days = [day for day in table.days() if day >= min_day]
            unchanged = anti_join_null_safe(
                table.read_days(days), starts, SERIES_KEY, where=needs_recompute
            )
            table.rewrite_days(
                days,
                union_by_name([unchanged, recomputed.drop("redo_from")]),
                change.marks,
            )


def _find_lookback_start(
    starts: DataFrame, steps: DataFrame, look_back: int, broadcast: bool
) -> DataFrame:
    """Find a `read_from` day per series, at least `look_back` rows before `redo_from`, or null if none is in range."""
    spans = range(look_back, DAYS_PER_ROW * look_back + 1, look_back)
    age = F.datediff("redo_from", "d")
    hinted_starts = F.broadcast(starts) if broadcast else starts
    in_range = age.between(1, spans[-1])
    recent = join_null_safe(
        steps.select(*SERIES_DAY_KEY), hinted_starts, SERIES_KEY, "inner", in_range
    )
    min_span = F.coalesce(
        *(F.when(F.count_if(age <= span) >= look_back, span) for span in spans)
    )
    return (
        union_by_name([recent, starts])
        .groupBy(*SERIES_KEY)
        .agg(F.date_sub(F.min("redo_from"), min_span).alias("read_from"))
    )


def _read_target_rows(change: ChangeSet, days: Collection[int]) -> DataFrame:
    return change.table.read_days(days)


def _read_selling_days(change: ChangeSet, days: Collection[int]) -> DataFrame:
    return selling_days(change.read(DAILY, days))


def _build_daily_sales(lines: DataFrame) -> DataFrame:
    return aggregate_daily_sales(repartition_evenly(lines, SERIES_KEY))


def _features(daily: DataFrame, position: DataFrame, calendar: DataFrame) -> DataFrame:
    _, max_rows_per_key = estimate_key_skew(
        position.filter(all_not_null(*SERIES_DAY_KEY)), SERIES_DAY_KEY
    )
    return demand_features(
        feature_days_from_silver(daily, position, calendar),
        at_most=max(max_rows_per_key, 1),
    )


def _build_anomaly_alerts(daily: DataFrame) -> DataFrame:
    return (
        baseline_anomalies(repartition_evenly(selling_days(daily), SERIES_KEY))
        .filter("is_anomaly")
        .drop("is_anomaly")
    )


DAILY = DerivedTable(
    "sales_daily",
    "silver",
    build=_build_daily_sales,
    reads=(SALES,),
    update=partial(_merge_added_rows, combine=series_days),
    lag_minutes=5,
    control="qty",
)
POSITION = DerivedTable(
    "inventory_position",
    "silver",
    build=inventory_position,
    reads=(SNAPSHOTS, PROMOTIONS, CALENDAR),
    update=_recompute_days,
    lag_minutes=5,
    control="on_hand",
)
OTIF = DerivedTable(
    "otif_orderline",
    "gold",
    build=otif_lines,
    reads=(ORDERS,),
    update=_merge_added_rows,
    lag_minutes=15,
    control="otif_flag",
    day="promised_date",
)
STOCKOUTS = DerivedTable(
    "stockout_daily",
    "gold",
    build=stockout_days,
    reads=(DAILY, POSITION),
    update=_recompute_days,
    lag_minutes=15,
    control="lost_sale_flag",
)
FEATURES = DerivedTable(
    "demand_features",
    "features",
    build=_features,
    reads=(DAILY, POSITION, CALENDAR),
    update=partial(_recompute_series, look_back=WEEK_ROWS, steps=_read_target_rows),
    lag_minutes=60,
    control="qty_lag7",
)
ANOMALY_ALERTS = DerivedTable(
    "anomaly_alerts",
    "ml",
    build=_build_anomaly_alerts,
    reads=(DAILY,),
    update=partial(
        _recompute_series,
        look_back=BASELINE_ROWS + STDDEV_ROWS,
        steps=_read_selling_days,
    ),
    lag_minutes=15,
    control="qty",
)
COVER = DerivedTable(
    "days_of_cover",
    "gold",
    build=days_of_cover,
    reads=(SNAPSHOTS, DAILY),
    update=partial(_recompute_series, look_back=DEMAND_ROWS, steps=_read_target_rows),
    lag_minutes=24 * 60,
    control="on_hand",
)

# The five core tables that everything downstream depends on.
DERIVED_TABLES = (DAILY, POSITION, OTIF, STOCKOUTS, FEATURES)
