"""The points ledger kept current from the review log read as a stream.

The stream is joined to the static checks table for the reviewed peer and
aggregated per (reviewer, reviewed peer) in Structured Streaming state:
Start count, lowest review id and the state of that lowest row. Every
micro-batch publishes the pairs that it changed, however many there are
already. The ledger is read as the opening one with the newest row of each pair
applied by the batch rule of ``operators.ledger``. As a function of the lifetime
aggregates it does not depend on how the log was cut into batches or on late
rows (there is no watermark; pair state is kept for ever).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.ids import max_id
from ..operators.ledger import LEDGER_COLUMNS, PAIR, apply_pair_effects
from ..sources.schema import SCHOOL_TABLES
from .common import parquet_stream, refuse_new_checkpoint
from .log import BatchLog

PAIR_SCHEMA = T.StructType([
    T.StructField("checking_peer", T.StringType()), T.StructField("checked_peer", T.StringType()),
    T.StructField("starts", T.LongType()), T.StructField("first_id", T.LongType()),
    T.StructField("opens_with_start", T.BooleanType()),
])


class LedgerStream:
    """The ledger of one stream: the opening one and, below ``root``, the log of
    changed pairs with their lifetime aggregates."""

    def __init__(self, spark: SparkSession, root: str, opening_ledger: DataFrame):
        self.spark = spark
        self.opening = opening_ledger
        # The opening ledger is fixed for the stream's life.
        self.base_id = max_id(opening_ledger)
        self.pairs = BatchLog(spark, f"{root}/pairs", PAIR_SCHEMA, PAIR)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: idempotent per batch id."""
        self.pairs.append(updates, batch_id)

    def current(self) -> DataFrame:
        """The ledger after the last batch."""
        return apply_pair_effects(self.opening, self.pairs.read(), self.base_id).select(*LEDGER_COLUMNS)


def start_ledger_stream(spark: SparkSession, p2p_source: str, checks: DataFrame, sink: LedgerStream,
                        checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream over the p2p files in ``p2p_source``; it processes
    what is there and stops (``availableNow``). Restarting with the same
    ``checkpoint`` continues after the last committed batch."""
    refuse_new_checkpoint(sink, checkpoint)
    reviews = parquet_stream(spark, p2p_source, SCHOOL_TABLES["p2p"], max_files_per_trigger)
    owners = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"))
    pairs = (reviews.join(owners, "check_id")
                    .groupBy(*PAIR)
                    .agg(F.count_if(F.col("state") == "Start").alias("starts"),
                         F.min("id").alias("first_id"),
                         F.min(F.struct(F.col("id"), F.col("state"))).alias("_first")))
    pairs = pairs.select(*PAIR, "starts", "first_id",
                         F.coalesce(F.col("_first.state") == "Start", F.lit(False)).alias("opens_with_start"))
    return (pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
