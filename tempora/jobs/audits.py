"""Row-level audits: which rows of a research panel look ahead, and what rests on each delivered file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import active_at
from tempora.jobs.context import Warehouse
from tempora.jobs.reference import vault_prices
from tempora.jobs.statements import statements_known_at_prices, with_latest_period
from tempora.plans import financials as fin
from tempora.plans.marts import RETURN_HORIZONS, by_security
from tempora.plans.prices import current_securities
from tempora.plans.securities import current_members


def audit_index_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of a naive index panel that use what nobody knew on their day.

    The panel takes today's members of each index with all their prices, the
    statement of the latest period that had ended, and today's sector.  A row is
    returned if the security was no member on the day, the statement was not yet
    published, or the sector was another one.  A security's memberships and
    versions are few, so they travel as lists beside its prices.
    """
    wh = Warehouse(spark, data_dir)
    f, day = wh.feeds, F.col("price_date")
    today = current_members(f.index_membership, f.security_master).select("index_name", "security_id").distinct()
    stints = f.index_membership.groupBy("index_name", "security_id").agg(F.collect_set(F.struct("effective_date", "exit_date")).alias("stints"))
    indices = (stints.join(today, ["index_name", "security_id"]).groupBy("security_id")
               .agg(F.collect_list(F.struct("index_name", "stints")).alias("indices")))
    versions = (f.security_master.groupBy("security_id").agg(F.collect_set(F.struct("valid_from", "valid_to", "security_key", "sector")).alias("versions"))
                .join(current_securities(f.security_master).select("security_id", F.col("sector").alias("sector_today")), "security_id"))

    def order(v: Column) -> Column:
        """The version of the day comes first, else the earliest one."""
        valid, since = F.coalesce(active_at(v["valid_from"], v["valid_to"], day), F.lit(False)), F.unix_date(v["valid_from"])
        return F.struct(valid.alias("valid"), F.when(valid, since).alias("since"), (-since).alias("early"), (-v["security_key"]).alias("key"), v["sector"].alias("sector"))

    prices = wh.price_fact.select("security_id", "price_date").join(indices, "security_id").join(versions, "security_id")
    dated = with_latest_period(prices, f.financial_feed)
    told = dated.select(
        "security_id", "price_date", "publication_date", F.explode("indices").alias("index"),
        F.coalesce(F.col("publication_date") > day, F.lit(False)).alias("unpublished_statement"),
        (~F.array_max(F.transform("versions", order))["sector"].eqNullSafe(F.col("sector_today"))).alias("later_sector"))
    member = F.exists("index.stints", lambda s: F.coalesce(active_at(s["effective_date"], s["exit_date"], day), F.lit(False)))
    return (told.withColumn("outside_membership", ~member).filter("outside_membership OR unpublished_statement OR later_sector")
            .select("index.index_name", "security_id", "price_date", "publication_date", "outside_membership", "unpublished_statement", "later_sector"))


def _counted(rows: DataFrame, feed: str, **counts: Column) -> DataFrame:
    return rows.groupBy("source_file").agg(*(c.alias(name) for name, c in counts.items())).withColumn("feed", F.lit(feed))


def trace_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rests on each delivered price and statement file: vault versions, facts and mart rows.

    Each table is counted by file on its own, and only the counts are brought
    together, so a file with very many rows is never gathered.
    """
    wh = Warehouse(spark, data_dir)
    f, rows = wh.feeds, F.count(F.lit(1))
    versions = {"opened_versions": rows, "current_versions": F.count_if("is_current")}

    # The file of a known price: of the latest arrival, then of the highest close, then the first by name.
    delivered = f.price_feed.filter("security_id IS NOT NULL AND price_date IS NOT NULL AND close > 0")
    files = (delivered.groupBy("security_id", "price_date", "arrived_at", "close").agg(F.min("source_file").alias("source_file"))
             .groupBy("security_id", "price_date").agg(F.max(F.struct("arrived_at", "close", "source_file")).alias("known")))
    fact = (wh.price_fact.select("security_id", "price_date", "close_price").join(files, ["security_id", "price_date"])
            .select("security_id", "price_date", "close_price", "known.source_file"))
    source = F.struct("source_file")
    used = F.array_compact(F.array(source, *(F.lag(source, n).over(by_security()) for _, n in RETURN_HORIZONS)))
    returns = (fact.filter("close_price IS NOT NULL").select(used.alias("used"))
               .select(F.explode(F.array_distinct("used")).alias("u")).select("u.source_file"))

    vault = wh.vault_financials
    statements = wh.financial_fact.select(*fin.STATEMENT_KEY).join(
        fin.current_statements(vault).select(*fin.STATEMENT_KEY, "source_file"), fin.STATEMENT_KEY)
    attached = statements_known_at_prices(wh.known_prices.select("security_id", "price_date"), f.financial_feed,
                                          ["reporting_period_end", "source_file"]).filter("reporting_period_end IS NOT NULL")
    parts = [_counted(f.price_feed, "prices", delivered_rows=rows), _counted(f.financial_feed, "financials", delivered_rows=rows),
             _counted(vault_prices(f.price_feed, ("source_file",)), "prices", **versions), _counted(vault, "financials", **versions),
             _counted(fact, "prices", fact_rows=rows), _counted(statements, "financials", fact_rows=rows),
             _counted(returns, "prices", dependent_rows=rows), _counted(attached, "financials", dependent_rows=rows)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    names = ["delivered_rows", "opened_versions", "current_versions", "fact_rows", "dependent_rows"]
    return together.groupBy("feed", "source_file").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
