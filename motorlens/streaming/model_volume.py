"""Running units and record counts per (model, year) over a stream of sales records.

No watermark: a record loaded years after its sales year still counts. The per-group
totals live in the state store inside the checkpoint; their number is bounded by models x
years, not by rows. Every micro-batch writes the complete table to its own epoch folder
(idempotent when a batch is replayed after a failure), and readers take the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from motorlens.session import stream_source, use_disk_backed_state

from motorlens.functions import expressions as X
from motorlens.operators.filters import filter_sales
from motorlens.plans.common import SELECTED_SALES_SQL
from motorlens.schema import DEFAULT_SELECTION, Selection
from motorlens.sources.tables import TABLE_SCHEMAS, SalesTables, conform_sales


# Layout of the written totals; ``epoch`` is the micro-batch folder.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("volume", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def running_model_volume(stream: DataFrame, tables: SalesTables, sel: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The streaming aggregate: selection (stream-static semi-joins with the lookups),
    then units and records per (model, year)."""
    chosen = filter_sales(conform_sales(stream), tables.lookups, sel)
    return chosen.groupBy("model", "year").agg(
        X.volume_sum().alias("volume"), F.count(F.lit(1)).cast("bigint").alias("records")
    )


def start_model_volume(
    spark: SparkSession,
    source_path: str,
    tables: SalesTables,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(TABLE_SCHEMAS["car_sales"])
    source_path = stream_source(source_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_model_volume(reader.parquet(source_path), tables)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/epoch={epoch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    use_disk_backed_state(spark)
    return writer.start()


def read_model_volume(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete table written by the stream."""
    df = spark.read.schema(TOTALS_SCHEMA).parquet(output_path)
    newest = df.agg(F.max("epoch")).scalar()
    return df.where(F.col("epoch") == newest).select("model", "year", "volume", "records")


# Reference SQL (DuckDB): the batch result the stream converges to.
STREAMING_MODEL_VOLUME_SQL = SELECTED_SALES_SQL + """
SELECT model, year, coalesce(sum(sales_volume), 0)::BIGINT AS volume, count(*)::BIGINT AS records
FROM selected GROUP BY model, year
"""
