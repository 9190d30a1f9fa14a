"""Continuous ingestion of dealer extract lines.

Lines arrive in any order and any number of batches, and may arrive again. The stream
first drops repeated lines with Spark's streaming deduplication on (file_name, line_no),
whose state is spread over the state store by the full key, so a line loads at most once,
also after a restart. Each file's lines are then spread over ``buckets`` groups by line
number, and the header line is copied to every group of its file, so a file holding a
large share of all lines still spreads over many tasks. Per (file, bucket) the checkpoint
keeps only the header once it has arrived and the data lines still waiting for it; a line
is released with its file's header as soon as the header is known, and the header itself
is released once (from bucket 0) so an incomplete file can be reported. The per-group
logic is a few lines of pandas over each group's new lines; parsing and typing stay in
Spark SQL with the batch rules (``motorlens.sources.extract``). Records and rejects are
appended to one Parquet table partitioned by ``kind`` and ``year`` through the file sink,
whose commit log makes each batch land exactly once.

The output table is read back through its commit log (``read_ingested``), never by
listing files, so a half-written batch is never seen.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from motorlens.schema import SALES_FIELDS
from motorlens.session import stream_source, use_disk_backed_state
from motorlens.sources.tables import TABLE_SCHEMAS

from motorlens.sources.extract import (
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    _header_columns,
    is_data_line,
    line_fields,
)

OUTPUT_COLUMNS = ("kind", *RECORD_COLUMNS, "reason", "line")

# Layout of the output table; reading with it works before the first file exists.
OUTPUT_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [T.StructField(c, T.StringType() if c in ("file_name", "model") else T.LongType()) for c in RECORD_COLUMNS[:3]]
    + [T.StructField(n, t) for n, t in SALES_FIELDS if n != "model" and n != "loaded_at"]
    + [T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())]
)


# What each (file, bucket) group's state holds and what it releases.
RELEASED_SCHEMA = "file_name string, line_no bigint, line string, header_line string"
STATE_SCHEMA = "header_line string, waiting_no array<bigint>, waiting_line array<string>"

# Groups per file; a file's data lines are spread over them by line number.
DEFAULT_BUCKETS = 64


def release_lines(key, batches, state):
    """Per (file, bucket): hold data lines until the header is known, then release them
    with the header; bucket 0 also releases the header line itself. Lines reaching here
    are already free of repeats."""
    file_name, bucket = key
    if state.exists:
        header, waiting_no, waiting_line = state.get
        waiting = dict(zip(waiting_no, waiting_line))
    else:
        header, waiting = None, {}
    out_no, out_line = [], []
    for pdf in batches:
        for no, line in zip(pdf["line_no"].tolist(), pdf["line"].tolist()):
            if no == 1:
                header = line
                if bucket == 0:
                    out_no.append(1)
                    out_line.append(line)
            else:
                waiting[no] = line
    if header is not None and waiting:
        out_no += list(waiting)
        out_line += list(waiting.values())
        waiting = {}
    state.update((header, list(waiting), list(waiting.values())))
    if out_no:
        yield pd.DataFrame({"file_name": file_name, "line_no": out_no, "line": out_line, "header_line": header})


def ingest_stream(lines: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The streaming plan: lines in, records and rejects out (``kind`` 'record' or
    'reject')."""
    bucket = F.pmod(F.xxhash64("line_no"), F.lit(buckets)).cast("int")
    # The header goes to every bucket of its file; a data line to the bucket of its number.
    spread = F.when(F.col("line_no") == 1, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(bucket))
    released = (
        lines.select("file_name", "line_no", "line")
        .dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", "line", F.explode(spread).alias("bucket"))
        .groupBy("file_name", "bucket")
        .applyInPandasWithState(release_lines, RELEASED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
    with_header = released.select(
        "file_name", "line_no", "line", F.col("header_line").alias("_header_line"), *_header_columns(F.col("header_line"))
    )
    fields = line_fields(with_header)
    incomplete_header = (F.col("line_no") == 1) & ~F.col("_complete")
    data = is_data_line()
    kind = (
        F.when(incomplete_header, F.lit("reject"))
        .when(data & (F.col("_status") == "ok"), F.lit("record"))
        .when(data, F.lit("reject"))
    )
    reason = F.when(incomplete_header, F.lit("missing_field")).when(
        data & (F.col("_status") != "ok"), F.col("_status")
    )
    record = F.col("kind") == "record"
    reject_line = F.col("kind") == "reject"
    out = fields.select("*", kind.alias("kind"), reason.alias("reason")).where(F.col("kind").isNotNull())
    return out.select(
        "kind",
        "file_name",
        "line_no",
        *[F.when(record, F.col(c)).alias(c) for c in RECORD_COLUMNS[2:]],
        "reason",
        F.when(reject_line, F.col("line")).alias("line"),
    )


def start_extract_ingest(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start the ingestion stream from a Parquet folder (or file) of extract lines.

    With ``available_now`` the query processes what is there and stops; otherwise it keeps
    polling for new files. Restarting with the same checkpoint resumes where it stopped.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["sales_extract_lines"])
    source_path = stream_source(source_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = ingest_stream(reader.parquet(source_path), buckets)
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("kind", "year")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    use_disk_backed_state(spark)
    return writer.start()


def read_ingested(spark: SparkSession, output_path: str) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of an ingestion output table, read through its commit log."""
    df = spark.read.schema(OUTPUT_SCHEMA).parquet(output_path)
    records = df.where(F.col("kind") == "record").select(
        *[F.col(c).cast("int").alias(c) if c == "year" else F.col(c) for c in RECORD_COLUMNS]
    )
    rejects = df.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)
    return records, rejects
