"""Streaming jobs converge to the batch result across batches, repeats and restarts."""

import os

from pyspark.sql import functions as F

from motorlens import jobs
from motorlens.plans.models import model_year_summary
from motorlens.plans.common import selected
from motorlens.sources.extract import parse_extract
from motorlens.sources.tables import SalesTables
from motorlens.streaming.extract_ingest import read_ingested, start_extract_ingest
from motorlens.streaming.model_volume import read_model_volume, start_model_volume


def test_incremental_ingest_survives_restart(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/sales_extract_lines.parquet")
    source = os.path.join(scratch, "lines-src")
    out, ckpt = os.path.join(scratch, "lines-out"), os.path.join(scratch, "lines-ckpt")
    # Data lines first, headers last, and a third of the lines delivered twice.
    data = lines.where("line_no > 1")
    early = data.where(F.hash("file_name", "line_no") % 3 == 0)
    late = data.where(F.hash("file_name", "line_no") % 3 != 0)
    headers = lines.where("line_no = 1")
    early.coalesce(1).write.parquet(os.path.join(source, "d1"))
    q = start_extract_ingest(spark, source + "/d1", out, ckpt)
    q.awaitTermination()
    assert read_ingested(spark, out)[0].count() == 0  # no header has arrived yet
    late.unionByName(early).coalesce(1).write.parquet(os.path.join(source, "d2"))
    headers.coalesce(1).write.parquet(os.path.join(source, "d3"))
    q = start_extract_ingest(spark, source + "/d[1-3]", out, ckpt)
    q.awaitTermination()
    records, rejects = read_ingested(spark, out)
    expected = parse_extract(lines)
    assert records.count() == expected.records.count()
    assert records.exceptAll(expected.records).count() == 0
    assert rejects.exceptAll(expected.rejects).count() == 0 and rejects.count() == expected.rejects.count()


def test_running_model_volume_survives_restart(spark, sf001, scratch):
    sales = spark.read.parquet(f"{sf001}/car_sales.parquet")
    source = os.path.join(scratch, "sales-src")
    out, ckpt = os.path.join(scratch, "sales-out"), os.path.join(scratch, "sales-ckpt")
    parts = [sales.where(F.pmod(F.hash("loaded_at"), F.lit(3)) == i) for i in range(3)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(source, f"p{i}"))
    tables = SalesTables.load(spark, sf001)
    q = start_model_volume(spark, source + "/p0", tables, out, ckpt)
    q.awaitTermination()
    q = start_model_volume(spark, source + "/p[0-2]", tables, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_model_volume(spark, out)
    batch = model_year_summary(selected(tables)).select("model", "year", "volume", "records")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_jobs_go_on_in_the_folder_of_an_earlier_run(spark, sf0001, scratch):
    for job, name in ((jobs.incremental_sales_ingest, "ingest"), (jobs.streaming_model_volume, "volume")):
        folder = os.path.join(scratch, f"{name}-run")
        first = sorted(map(repr, job(spark, sf0001, folder).collect()))
        assert first and sorted(map(repr, job(spark, sf0001, folder).collect())) == first
        assert sorted(map(repr, job(spark, sf0001).collect())) == first


def test_incremental_ingest_few_buckets_and_full_redelivery(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/sales_extract_lines.parquet")
    source = os.path.join(scratch, "odd-lines-src")
    out, ckpt = os.path.join(scratch, "odd-lines-out"), os.path.join(scratch, "odd-lines-ckpt")
    # Two buckets per file, so every header is shared by several lines of its group; then
    # every line (copies included) arrives once more after a restart and must not load again.
    lines.coalesce(1).write.parquet(os.path.join(source, "first"))
    start_extract_ingest(spark, source + "/first", out, ckpt, buckets=2).awaitTermination()
    lines.coalesce(1).write.parquet(os.path.join(source, "again"))
    start_extract_ingest(spark, source + "/{first,again}", out, ckpt, buckets=2).awaitTermination()
    records, rejects = read_ingested(spark, out)
    expected = parse_extract(lines)
    assert records.count() == expected.records.count()
    assert records.exceptAll(expected.records).count() == 0
    assert rejects.count() == expected.rejects.count()
    assert rejects.exceptAll(expected.rejects).count() == 0


def test_state_store_choice_respects_the_session(spark):
    from motorlens.session import ROCKSDB_STATE_STORE, STATE_STORE_KEY, use_disk_backed_state

    before = spark.conf.get(STATE_STORE_KEY, None)
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(STATE_STORE_KEY, hdfs)
        use_disk_backed_state(spark)
        assert spark.conf.get(STATE_STORE_KEY) == hdfs
        spark.conf.unset(STATE_STORE_KEY)
        use_disk_backed_state(spark)
        assert spark.conf.get(STATE_STORE_KEY) == ROCKSDB_STATE_STORE
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)
