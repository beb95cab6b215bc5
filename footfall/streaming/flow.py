"""A streaming query paired with the output table it maintains."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from footfall.sources import files
from footfall.streaming.feeds import Feed, parse_micro_batch


def get_feed_session(feed: Feed) -> SparkSession:
    """Return the feed's SparkSession."""
    return _get_streams(feed)[0].sparkSession


def _get_streams(feed: Feed) -> list[DataFrame]:
    return [feed] if isinstance(feed, DataFrame) else list(feed)


@dataclass(frozen=True)
class Flow:
    """A streaming pipeline in which ``store`` writes each micro-batch to tables in ``folder`` and ``result`` reads them.

    ``feeds`` are keyed by input table name and consumed by a single query. ``store`` receives the batch ID followed by
    one DataFrame per feed. On restart, Spark retries an unfinished batch with the same ID. The tables apply each ID
    exactly once, so no rows are lost or duplicated. The checkpoint in ``folder`` must be kept with the tables.
    """

    feeds: Mapping[str, Feed]
    store: Callable[..., None]
    result: Callable[[], DataFrame]
    folder: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. ``"10 minutes"``. By default, process available data and stop."""
        # Pack each stream into its own struct column, which is null for other streams' rows after the union.
        streams = [
            (name, stream)
            for name, feed in self.feeds.items()
            for stream in _get_streams(feed)
        ]
        packed = (
            stream.select(struct("*").alias(f"stream_{index}"))
            for index, (_, stream) in enumerate(streams)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            dfs_by_feed = defaultdict(list)
            for column, (name, _) in zip(batch_df.columns, streams):
                dfs_by_feed[name].append(
                    parse_micro_batch(
                        batch_df.dropna(subset=column).select(f"{column}.*"), name
                    )
                )
            self.store(
                batch_id,
                *(reduce(DataFrame.union, dfs) for dfs in dfs_by_feed.values()),
            )

        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), packed
        )
        writer = combined_stream.writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).start()

    def drain(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
