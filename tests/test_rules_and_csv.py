"""Caller-given rules and CSV feeds on small made-up files."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from compare import assert_same_rows
from rows import d, feed, ts
from tempora.jobs.rule_loads import flow_rules, load_files_by_rules, load_flow_files_by_rules
from tempora.plans.rules import InRange, MaxLength, Nulls, RatioOfSums, RowCount
from tempora.session import run_folder
from tempora.sources.csv_files import FORMAT, load_csv_feed
from tempora.sources.store import TableStore

FLOW_FILE_RULES = """
WITH f AS (SELECT f.*, m.security_id IS NULL AS unknown, count(*) OVER (PARTITION BY source_file, f.security_id, flow_date) AS n
           FROM flow_feed f LEFT JOIN (SELECT DISTINCT security_id FROM security_master) m ON f.security_id = m.security_id),
s AS (SELECT source_file, count(*) AS rows, count(*) - count(security_id) AS k1, count(*) - count(flow_date) AS k2,
             [count(*) - count(fii_buy_value), count(*) - count(fii_sell_value), count(*) - count(dii_buy_value), count(*) - count(dii_sell_value)] AS nulls,
             [min(fii_buy_value), min(fii_sell_value), min(dii_buy_value), min(dii_sell_value)] AS least,
             count(*) FILTER (unknown) AS unknown, count(*) FILTER (n > 1) AS repeated,
             CAST(sum(fii_buy_value) AS DOUBLE) / nullif(CAST(sum(fii_sell_value) AS DOUBLE), 0) AS ratio
      FROM f GROUP BY source_file),
r AS (SELECT source_file, unnest([
        {'rule_name': 'null_keys', 'failed': CAST(k1 > 0 AS INT) + CAST(k2 > 0 AS INT), 'total': 2},
        {'rule_name': 'null_values', 'failed': len(list_filter(nulls, lambda x: x * 100 > 5 * rows)), 'total': 4},
        {'rule_name': 'not_negative', 'failed': len(list_filter(least, lambda x: x < 0)), 'total': 4},
        {'rule_name': 'known_security', 'failed': unknown, 'total': rows},
        {'rule_name': 'duplicate_check', 'failed': repeated, 'total': rows},
        {'rule_name': 'fii_balance', 'failed': CAST(ratio < 0.2 OR ratio > 5 AS INT), 'total': 1}], recursive := true) FROM s)
SELECT source_file, rule_name, CASE WHEN failed IS NULL THEN 'ERROR' WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       coalesce(failed, 1) AS failed_count, CASE WHEN failed IS NULL THEN 1 ELSE total END AS total_count,
       round(100.0 * count(*) FILTER (failed = 0) OVER (PARTITION BY source_file) / 6, 2) AS pass_rate,
       count(*) FILTER (failed = 0) OVER (PARTITION BY source_file) = 6 AS is_loaded
FROM r"""


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_flow_files_match_sql(spark, data_root, data):
    folder, con = os.path.join(data_root, data), duckdb.connect()
    for name in ("flow_feed", "security_master"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    store = TableStore(spark)
    out = load_flow_files_by_rules(spark, folder, store=store)
    assert_same_rows([tuple(r) for r in out.collect()], con.execute(FLOW_FILE_RULES).fetchall(), out.columns)
    loaded = out.filter("is_loaded").select("source_file").distinct()
    flows = spark.read.parquet(f"{folder}/flow_feed.parquet")
    assert store.read("staging/flows").count() == flows.join(loaded, "source_file").count()
    assert store.read("control/flows_alerts").count() == out.filter("NOT is_loaded").select("source_file").distinct().count()


def test_a_rule_that_cannot_be_computed_fails_alone(spark):
    master = feed(spark, "security_master", [{"security_id": "AAA"}])
    flows = feed(spark, "flow_feed", [
        {"security_id": "AAA", "flow_date": d("2024-01-01"), "fii_buy_value": Decimal(1), "fii_sell_value": Decimal(0), "dii_buy_value": Decimal(1), "dii_sell_value": Decimal(1), "source_file": "a"},
        {"security_id": "BBB", "flow_date": d("2024-01-01"), "fii_buy_value": Decimal(1), "fii_sell_value": Decimal(1), "dii_buy_value": Decimal(-1), "dii_sell_value": Decimal(1), "source_file": "b"}])
    rules = [*flow_rules(master), Nulls("missing_column", ["nowhere"]), InRange("small", ["dii_sell_value"], high=1), MaxLength("short", ["security_id"], longest=2),
             RatioOfSums("text", "security_id", "fii_buy_value", 0, 1), RowCount("one_row", 1)]
    store = TableStore(spark)
    got = {(r["source_file"], r["rule_name"]): (r["status"], r["failed_count"]) for r in load_files_by_rules(flows, rules, store, "f", min_pass_rate=60).collect()}
    assert got["a", "fii_balance"] == got["a", "missing_column"] == got["b", "missing_column"] == ("ERROR", 1)
    assert got["b", "not_negative"] == got["b", "known_security"] == got["b", "short"] == ("FAIL", 1)
    assert got["a", "small"] == got["b", "one_row"] == ("PASS", 0)
    quarantined = store.read("quarantine/f").collect()
    assert [r["source_file"] for r in store.read("staging/f").collect()] == ["a"]
    assert [(r["source_file"], r["failed_rules"]) for r in quarantined] == [("b", ["not_negative", "known_security", "short"])]


def test_csv_rows_come_back_value_by_value_and_malformed_ones_with_a_reason(spark):
    # Made-up rows with every mark that CSV has to escape.
    texts = [' lead, "quoted" and\nbroken ', "ünï — 漢字", None, "plain", '"', "a\\"]
    rows = [{"security_id": f"S{i}", "action_type": t, "ex_date": d("2024-02-13"), "dividend_amount": Decimal(i), "details": t, "source_file": "x, y.csv",
             "arrived_at": ts("2024-01-02 03:04:05.000006")} for i, t in enumerate(texts)]
    given, folder = feed(spark, "corporate_action_feed", rows), run_folder(spark, "csv")
    faulty = given.selectExpr("* EXCEPT (ex_date, split_ratio_to)", "IF(security_id = 'S3', '13/02/2024', CAST(ex_date AS STRING)) AS ex_date",
                              "IF(security_id = 'S3', '1,000', NULL) AS split_ratio_to")
    faulty.selectExpr("*", "source_file AS file").coalesce(1).write.partitionBy("file").options(**FORMAT).csv(f"{folder}/a")
    store = TableStore(spark)
    assert [tuple(r) for r in load_csv_feed(spark, f"{folder}/a", "corporate_action_feed", store).collect()] == [("corporate_action_feed", "x, y.csv", 5, 1)]
    assert sorted(store.read("staging/corporate_action_feed").collect()) == sorted(given.filter("security_id <> 'S3'").collect())
    rejected = store.read("quarantine/corporate_action_feed_csv").collect()
    assert len(rejected) == 1 and "plain" in rejected[0]["raw_text"] and rejected[0]["file"] == "x, y.csv"
    assert "ex_date: 13/02/2024" in rejected[0]["reason"] and "split_ratio_to: 1,000" in rejected[0]["reason"]
