"""A stream of landed pages in which each URL is processed at most once per time horizon.

Pages are keyed by URL and passed through ``applyInPandasWithState``: the state of a URL is the
fetch time of the last page passed on, and a page passes when no page of its URL passed less
than the horizon before it. The state's event-time timeout is that time plus the horizon, so
state is dropped as soon as the watermark shows no later page can be held back by it: the
state held is bounded by the URLs seen within one horizon, not by the whole history. Progress
and state live in the checkpoint, so a restarted stream resumes without reprocessing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import prepare, shared_dir
from .sources import landed_glob, read_stream

DEFAULT_HORIZON = dt.timedelta(days=1)
OUTPUT_SCHEMA = "page_id long, url string, fetched_at timestamp"
STATE_SCHEMA = "last_passed long"


def _pass_once(horizon_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(["fetched_at", "page_id"], kind="mergesort")
        times = rows["fetched_at"].astype("datetime64[us]").astype("int64").tolist()
        keep = []
        for t in times:
            passed = last is None or t - last >= horizon_us
            keep.append(passed)
            if passed:
                last = t
        state.update((last,))
        state.setTimeoutTimestamp((last + horizon_us) // 1000)
        out = rows[keep]
        if len(out):
            yield out[["page_id", "url", "fetched_at"]]
    return step


def unique_pages(pages: DataFrame, horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Pages (a stream or a table) reduced to the ones that pass the once-per-horizon rule."""
    horizon_us = int(horizon.total_seconds() * 1_000_000)
    delay = f"{int(horizon.total_seconds())} seconds"
    return (pages.select("page_id", "url", "fetched_at").withWatermark("fetched_at", delay)
            .groupBy("url")
            .applyInPandasWithState(_pass_once(horizon_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def run_unique_pages(spark: SparkSession, source_path: str, output: str, checkpoint: str,
                     horizon: dt.timedelta = DEFAULT_HORIZON, max_files: int | None = None) -> None:
    """Drain the landed pages under ``source_path`` into ``output`` (Parquet) and stop."""
    stream = read_stream(spark, source_path, "web_pages", max_files)
    query = (unique_pages(stream, horizon).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    query.awaitTermination()


def stream_unique_pages_job(spark: SparkSession, root: str, horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    prepare(spark)
    folder = shared_dir(spark, "unique-pages")
    run_unique_pages(spark, landed_glob(root, "web_pages"), f"{folder}/out", f"{folder}/checkpoint", horizon)
    return spark.read.parquet(f"{folder}/out").select("page_id", "url", "fetched_at")
