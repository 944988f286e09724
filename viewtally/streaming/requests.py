"""A work table of requested hours, updated incrementally from a stream of run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from viewtally import schemas
from viewtally.functions import clock
from viewtally.plans.requests import hour_slots, resolve_ranges
from viewtally.schemas import HOUR_KEY
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.streaming.job import StreamJob

_REQUESTED_HOURS_SCHEMA = (
    "month INT, date INT, hour INT, requests BIGINT, first_request_id BIGINT, "
    "first_requested_at TIMESTAMP_NTZ, last_requested_at TIMESTAMP_NTZ"
)


class RequestedHours(StreamJob):
    """Tracks each requested hour's request count, first request ID and first and last timestamps.

    Invalid requests are written to the ``refused`` table with the rejection reason.
    """

    state_partitions = 4

    def __init__(self, spark: SparkSession, root: Location | str):
        super().__init__(spark, root)
        self.work = self.table("work", _REQUESTED_HOURS_SCHEMA, ["month"])
        self.refused = self.table("refused", schemas.REJECTED_REQUESTS_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_request = F.min(struct("requested_at", "request_id"))
        return (
            hour_slots(resolve_ranges(stream_df).drop("conf"))
            .groupBy(*HOUR_KEY)
            .agg(
                count("*").alias("requests"),
                first_request["request_id"].alias("first_request_id"),
                first_request["requested_at"].alias("first_requested_at"),
                F.max("requested_at").alias("last_requested_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.work.upsert(
            materialize(batch_df.withColumn("month", clock.date_to_month())), HOUR_KEY
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        invalid_df = resolve_ranges(stream_df).filter(col("error").isNotNull())
        writer = invalid_df.select(*self.refused.schema.names).writeStream
        rejected_sink = writer.format("parquet").option(
            "path", self.refused.location.uri
        )
        return {**super().sinks(stream_df), "refused": rejected_sink}

    def read(self) -> DataFrame:
        return self.work.read().drop("month")
