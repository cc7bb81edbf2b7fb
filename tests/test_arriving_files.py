"""Price files are taken up or set aside whole as they arrive."""

from __future__ import annotations

from decimal import Decimal

from rows import d, feed, ts
from tempora.session import run_folder
from tempora.sources.store import TableStore
from tempora.streaming.files import file_stream, ingest_price_files, run_to_end


def _price(file, close):
    return {"security_id": "AAA", "price_date": d("2024-01-02"), **dict.fromkeys(("open", "high", "low", "close"), Decimal(close)), "volume": 1,
            "source_file": file, "arrived_at": ts("2024-01-02 18:00:00")}


def test_files_set_aside_share_stored_files(spark):
    # Made-up files: forty with a negative price, and a valid one.
    landing, store = run_folder(spark, "landing"), TableStore(spark)
    rows = [_price(f"bad{n}", -1) for n in range(40)] + [_price("good", 5)]
    feed(spark, "price_feed", rows).coalesce(1).write.mode("append").parquet(landing)
    staged = ingest_price_files(spark, landing, store, run_folder(spark, "ckpt"))
    assert [r["source_file"] for r in staged.collect()] == ["good"]
    aside = store.read("quarantine/stream_price_files")
    assert sorted(r["source_file"] for r in aside.collect()) == sorted(f"bad{n}" for n in range(40))
    assert len(aside.inputFiles()) < 10
    assert store.read("quarantine/stream_dead_letters").count() == 40


def test_batches_are_planned_adaptively(spark):
    landing, seen = run_folder(spark, "landing"), []
    feed(spark, "price_feed", [_price("a", 1)]).write.mode("append").parquet(landing)

    def handle(batch, number):
        batch.groupBy("source_file").count().write.parquet(f"{run_folder(spark, 'counts')}/{number}")
        seen.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    run_to_end(file_stream(spark, landing, "price_feed"), handle, run_folder(spark, "ckpt"))
    assert seen == ["true"]
