"""The warehouse load as lasting, incremental runs.

Each run takes the feed rows that no earlier run took and brings the vaults and
facts up to date.  Tables are parted by year.  A vault part is merged with the
new rows of its year; the statement and flow facts are made again for those
years.  The price fact is made again only where something changed: from a new or
corrected day on, and for the whole history of a security whose adjustment
factors moved, be it by a new corporate action or by a corrected close before a
dividend.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit, ts_lit
from tempora.jobs.context import FINANCIAL_FACT_RANGE, FLOW_FACT_RANGE, PRICE_FACT_RANGE
from tempora.jobs.reference import FLOW_VALUES, PRICE_VALUES, flow_fact_of, with_net_flows
from tempora.operators.versioning import merge_versions, version_history
from tempora.plans import financials as fin
from tempora.plans import prices
from tempora.session import run_folder
from tempora.sources.states import Change, StateStore
from tempora.sources.tables import TRACKED_FINANCIALS, Feeds

RUN_ENDS = ("2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-01-01 00:00:00", None, None)
TICK = dt.timedelta(microseconds=1)
# The order in which rows of one key apply.
FLOW_ORDER = ["arrived_at", "source_file", *FLOW_VALUES]
PRICE_ORDER = ["arrived_at", "source_file", "close", "volume", "open", "high", "low"]
# What tells which delivery of a price is the known one.
KNOWN_PRICE = ["security_id", "price_date", *PRICE_VALUES, "source_file", "arrived_at"]


def _taken(change: Change, feeds: Feeds, name: str, before: dt.datetime | None) -> DataFrame:
    """The feed's rows that no run took yet and that arrived before ``before``; moves the feed's load position."""
    rows, since = feeds.table(name), change.positions.get(name)
    if since is not None:
        rows = rows.filter(F.col("arrived_at") > ts_lit(since))
    if before is not None:
        rows = rows.filter(F.col("arrived_at") < ts_lit(before))
    last = before - TICK if before is not None else rows.agg(F.max("arrived_at")).first()[0]
    if last is not None:
        change.positions[name] = max(last, since or last)
    return rows


def _years(rows: DataFrame, date_col: str) -> list[str]:
    return [str(r[0]) for r in rows.select(F.year(date_col)).distinct().collect()]


def _merged(change: Change, name: str, batch: DataFrame, keys: list[str], date_col: str, order: list[str], tracked: list[str],
            carry: Sequence[str] = (), shown=lambda df: df) -> list[str]:
    """Merge keyed rows into the parts of a vault that they fall into; returns these parts."""
    batch = batch.dropna(subset=keys)
    years = _years(batch, date_col)
    if not years:
        return []
    old = change.table(name, years)
    # Ranges of dates keep the rows of a year in few tasks, so that they are shuffled once and written to few files.
    ranges = [date_col, "security_id"]
    if old is None:
        vault = version_history(batch.repartitionByRange(*ranges), keys, [F.col(c).asc_nulls_last() for c in order], tracked, carry=carry)
    else:
        old = old.select(*keys, *tracked, *carry, "valid_from", "valid_to", "is_current")
        vault = merge_versions(old, batch, keys, [F.col(c) for c in order], tracked, carry=carry, ranges=ranges)
    return change.replace(name, shown(vault).withColumn("_year", F.year(date_col)), "_year", years, placed=True)


def _load_prices(change: Change, batch: DataFrame, actions: DataFrame, master: DataFrame) -> None:
    """Bring the known prices, the adjustment steps and the price fact up to date."""
    new = batch.filter("security_id is not null and price_date is not null and close > 0").select(*KNOWN_PRICE)
    years = _years(new, "price_date")
    if years:
        old = change.table("known_prices", years)
        rows = new if old is None else old.select(*KNOWN_PRICE).unionByName(new)
        known = prices.latest_delivered(rows.repartitionByRange("price_date", "security_id"))
        change.replace("known_prices", known.withColumn("_year", F.year("price_date")), "_year", years, placed=True)
    if not actions.isEmpty():
        before = change.table("corporate_actions")
        change.replace("corporate_actions", (actions if before is None else before.unionByName(actions)).withColumn("_all", F.lit("all")), "_all")
    known, acts = change.table("known_prices"), change.table("corporate_actions")
    if known is None or not years and actions.isEmpty():
        return
    acts = acts if acts is not None else actions

    steps_before = change.table("factor_steps")
    change.replace("factor_steps", prices.factor_steps(prices.action_factors(acts, known)).withColumn("_all", F.lit("all")), "_all", ["all"])
    steps = change.table("factor_steps")
    moved = steps if steps_before is None else steps.exceptAll(steps_before).unionByName(steps_before.exceptAll(steps))
    since = (new.select("security_id", "price_date").unionByName(moved.select("security_id", date_lit(prices.EARLIEST).alias("price_date")))
             .groupBy("security_id").agg(F.min("price_date").alias("_since")))
    # One row per security; stored, so that Spark sees how small it is and shuffles no prices to join it.
    change.replace("changed_since", since.withColumn("_all", F.lit("all")), "_all", ["all"])
    since = change.table("changed_since")
    first = since.agg(F.min("_since")).first()[0]
    years = [y for y in change.parts["known_prices"] if first is not None and int(y) >= first.year]
    changed = known.select("security_id", "price_date", *PRICE_VALUES).join(since.select("security_id"), "security_id", "left_semi")
    adjusted = prices.adjust_by_steps(changed.repartition("security_id"), steps)
    # The day after a changed one has another change from the day before, and it is later, so it is made again too.
    fact = (prices.fact_daily_prices(adjusted, master, *PRICE_FACT_RANGE).join(since, "security_id")
            .filter("price_date >= _since").drop("_since"))
    stored = change.table("fact_daily_prices", years)
    if stored is not None:
        kept = stored.join(since, "security_id", "left").filter("_since IS NULL OR price_date < _since")
        fact = kept.select(*fact.columns).unionByName(fact)
    change.replace("fact_daily_prices", fact.withColumn("_year", F.year("price_date")), "_year", years, placed=True)


def load_arrivals(store: StateStore, feeds: Feeds, before: dt.datetime | None = None) -> list[tuple[str, int, int]]:
    """One run: take the new rows (those that arrived before ``before``, if given) and commit all tables together.

    Returns (table_name, delivered_rows, row_count) per table.
    """
    change, master = store.change(), feeds.security_master
    given = {name: _taken(change, feeds, name, before) for name in ("price_feed", "financial_feed", "flow_feed", "corporate_action_feed")}
    counts = {name: rows.count() for name, rows in given.items()}

    if counts["price_feed"]:
        _merged(change, "vault_prices", given["price_feed"], ["security_id", "price_date"], "price_date", PRICE_ORDER, PRICE_VALUES)
    if counts["price_feed"] or counts["corporate_action_feed"]:
        _load_prices(change, given["price_feed"], given["corporate_action_feed"], master)
    if counts["financial_feed"]:
        years = _merged(change, "vault_financials", fin.keyed_statements(given["financial_feed"]), fin.STATEMENT_KEY, "reporting_period_end",
                        ["arrived_at", "source_file", "hash_diff"], TRACKED_FINANCIALS, fin.CARRIED)
        if years:
            fact = fin.fact_quarterly_financials(change.table("vault_financials", years), master, *FINANCIAL_FACT_RANGE)
            change.replace("fact_quarterly_financials", fact.withColumn("_year", F.year("reporting_period_end")), "_year", years)
    if counts["flow_feed"]:
        years = _merged(change, "vault_flows", given["flow_feed"], ["security_id", "flow_date"], "flow_date", FLOW_ORDER, FLOW_VALUES,
                        shown=with_net_flows)
        if years:
            fact = flow_fact_of(change.table("vault_flows", years), master, *FLOW_FACT_RANGE)
            change.replace("fact_institutional_flows", fact.withColumn("_year", F.year("flow_date")), "_year", years, placed=True)

    fed_by = {"vault_prices": "price_feed", "vault_financials": "financial_feed", "vault_flows": "flow_feed", "fact_daily_prices": "price_feed",
              "fact_quarterly_financials": "financial_feed", "fact_institutional_flows": "flow_feed"}
    result = [(table, counts[feed], change.rows(table)) for table, feed in fed_by.items()]
    change.log = [(table, "SUCCESS" if delivered else "NO_DATA", delivered) for table, delivered, _ in result]
    change.commit()
    return result


def incremental_warehouse_runs(spark: SparkSession, data_dir: str, ends: Sequence[str | None] = RUN_ENDS, root: str | None = None) -> DataFrame:
    """Load the warehouse in several runs on one lasting store, each up to the time in ``ends`` (None: all there is).

    One row per run and table.  ``root`` names the store; a later call with the same one goes on where it ended.
    """
    root, feeds = root or run_folder(spark, "lasting"), Feeds(spark, data_dir)
    rows = []
    for number, end in enumerate(ends, 1):
        # Each run opens the store anew, as separate jobs would.
        found = load_arrivals(StateStore(spark, root), feeds, dt.datetime.fromisoformat(end) if end else None)
        rows += [(number, *r) for r in found]
    return spark.createDataFrame(rows, "run int, table_name string, delivered_rows bigint, row_count bigint")
