"""Backfill a stream from historical data so it can continue with live data."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.dates import time_since_epoch
from shelfcast.session import run_in_parallel
from shelfcast.sources.bronze import HOLDS, RELOADED
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.locations import Location
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.catalog import DirectStream, DerivedTableStream
from shelfcast.streaming.live import HISTORY_PREFIX


def replay(
    stream: DirectStream | DerivedTableStream,
    source: str,
    warehouse: Warehouse,
    n_batches: int,
) -> None:
    """Replay a stream's source tables in `n_batches` arrival-time periods, oldest first.

    An interrupted replay can be resumed, and history is landed only once even if several streams read it.
    If the source has grown since an earlier replay, only the new rows are replayed.
    """
    spark = warehouse.spark
    landing = warehouse.area("landing")
    source_inputs = Inputs(warehouse.spark, source)
    folders = run_in_parallel(
        spark,
        lambda spec: _stage_pending_history(source_inputs, spec, landing, n_batches),
        stream.streamed,
    )
    bronze_specs = stream.streamed if isinstance(stream, DerivedTableStream) else ()
    backfilled = [
        spec
        for spec in bronze_specs
        if not warehouse.declared(spec).marks().get(RELOADED)
    ]
    inputs = Inputs(spark, source, warehouse, backfilled=backfilled)
    land_pending_periods(
        dict(zip(stream.streamed, folders)),
        landing,
        lambda: stream.catch_up(inputs, warehouse),
    )
    for spec in backfilled:
        if warehouse.declared(spec).marks().get(HOLDS) != source_inputs.progress(spec):
            warehouse.declared(spec).mark({HOLDS: source_inputs.progress(spec)})


def write_periods(df: DataFrame, folder: Location, n_periods: int) -> None:
    """Split `df` into equal-width arrival-time periods and write each to its own folder.

    Each period is written using a pushed-down filter, because a partitioned write would sort the full history.
    """
    arrival_col = "loaded_at" if "loaded_at" in df.columns else "landed_at"
    epoch_seconds = time_since_epoch("SECOND", arrival_col)
    min_ts, max_ts = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if min_ts is None:
        # Even an empty file triggers a micro-batch, which lets the stream create its tables.
        df.write.parquet((folder / "period=000000").path)
        return
    bucket = F.coalesce(
        F.width_bucket(epoch_seconds, F.lit(min_ts), F.lit(max_ts + 1), n_periods),
        F.lit(0),
    )
    # Collect the bounds as strings to preserve timestamps that Python's datetime can't represent.
    periods = (
        df.groupBy(bucket)
        .agg(F.min(arrival_col).cast("string"), F.max(arrival_col).cast("string"))
        .collect()
    )

    def write_period(period: Row) -> None:
        index, *bounds = period
        in_period = F.col(arrival_col).between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        df.filter(in_period if index else F.col(arrival_col).isNull()).write.parquet(
            (folder / f"period={index:06d}").path
        )

    run_in_parallel(df.sparkSession, write_period, periods)


def land_pending_periods(
    pending: Mapping[TableSpec, Location],
    landing: Location,
    catch_up: Callable[[], None],
) -> None:
    """Move `pending` periods into the landing area one at a time, calling `catch_up` after each."""
    periods = sorted(
        {period for folder in pending.values() for period in folder.names()}
    )
    for period in periods or [None]:
        for spec, folder in pending.items():
            if period in folder.names():
                (landing / spec.name).make_folder()
                (folder / period).move_to(
                    landing / spec.name / f"{folder.name}-{period}"
                )
        catch_up()


def _stage_pending_history(
    inputs: Inputs, spec: TableSpec, landing: Location, n_periods: int
) -> Location:
    """Stage source rows that haven't landed yet, once per source state, and return the staging folder."""
    staging_root = landing / "_history" / spec.name
    state = inputs.progress(spec)
    versions = staging_root.names()
    marker = staging_root / versions[-1] / "_complete" if versions else None
    if marker and marker.exists() and json.loads(marker.read_text()) == state:
        return staging_root / versions[-1]
    df = inputs.table(spec)
    landing_folder = landing / spec.name
    if paths := [
        (landing_folder / name).path
        for name in landing_folder.names()
        if name.startswith(HISTORY_PREFIX)
    ]:
        landed_df = landing.spark.read.schema(spec.schema).parquet(*paths)
        if not landed_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{spec.name} has lost rows that were already streamed; backfill a new warehouse"
            )
        df = df.exceptAll(landed_df)
    folder = staging_root / f"{HISTORY_PREFIX}{len(versions) + 1:06d}"
    write_periods(df, folder, n_periods)
    (folder / "_complete").write_text(json.dumps(state))
    return folder
