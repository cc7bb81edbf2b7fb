"""Version vaults kept up to date as files arrive, in whatever order.

A late row can fall into the middle of a key's versions and bring back changes
that its neighbours had hidden.  So the rows of valid files are kept, and the
versions of the years that a batch touches are made again from all their rows, in
one shuffle; the other years' versions stay.  Rows, versions, quarantine and the number of the
batch take effect in one state of the store.  A batch that is replayed after a
stop is told by its number and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.jobs.quality import financial_file_verdicts
from tempora.jobs.reference import vault_prices
from tempora.plans import financials as fin
from tempora.sources.states import StateStore
from tempora.streaming.files import file_stream, run_to_end


class Vault(NamedTuple):
    """``versions`` makes the vault of some rows; ``verdicts`` judges files, if there are rules for them."""

    feed: str
    keys: list[str]
    date_col: str
    versions: Callable[[DataFrame], DataFrame]
    verdicts: Callable[[SparkSession, DataFrame], DataFrame] | None = None


PRICES = Vault("price_feed", ["security_id", "price_date"], "price_date", vault_prices)
FINANCIALS = Vault("financial_feed", fin.STATEMENT_KEY, "reporting_period_end", fin.vault_financials, financial_file_verdicts)


def apply_batch(store: StateStore, vault: Vault, batch: DataFrame, number: int) -> None:
    """Take the files of one batch into the vault, or set them aside, once."""
    store.load()
    if store.batches.get(vault.feed, -1) >= number:
        return
    change, rows, spark = store.change(), batch, batch.sparkSession
    valid = rows
    if vault.verdicts:
        rows = batch.persist()
        verdicts = vault.verdicts(spark, rows).persist()
        valid = rows.join(verdicts.filter("is_valid").select("source_file"), "source_file", "left_semi")
        invalid = rows.join(verdicts.filter("NOT is_valid").select("source_file"), "source_file", "left_semi")
        letters = verdicts.filter("NOT is_valid").withColumn("reason", F.lit("validation errors"))
        for name, part in (("quarantine", invalid), ("dead_letters", letters)):
            change.replace(f"{vault.feed}_{name}", part.withColumn("_batch", F.lit(number)), "_batch")
    keyed = valid.select(*batch.columns).dropna(subset=vault.keys)
    # Parts of rows are named by year and batch, so they are only ever added to.
    name = f"{vault.feed}_rows"
    # Ranges of dates keep the rows of a year in few tasks, and thus in few files.
    dealt = keyed.repartitionByRange(vault.date_col, "security_id")
    new = change.replace(name, dealt.withColumn("_part", F.concat_ws("-", F.year(vault.date_col), F.lit(number))), "_part", placed=True)
    years = sorted({part.rpartition("-")[0] for part in new})
    if years:
        all_rows = change.table(name, [p for p in change.parts[name] if p.rpartition("-")[0] in years])
        versions = vault.versions(all_rows.repartitionByRange(vault.date_col, "security_id"))
        change.replace(f"{vault.feed}_vault", versions.withColumn("_year", F.year(vault.date_col)), "_year", years, placed=True)
    change.batches[vault.feed] = number
    change.log = [(vault.feed, "SUCCESS", rows.count())]
    change.commit()
    if vault.verdicts:
        verdicts.unpersist()
        rows.unpersist()


def stream_vault(spark: SparkSession, landing: str, vault: Vault, store: StateStore, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Take up all files that have arrived in ``landing``, and return the vault.

    The rows of a feed file lie in one stored file, so each batch has whole feed files.
    """
    run_to_end(file_stream(spark, landing, vault.feed, max_files), lambda batch, number: apply_batch(store, vault, batch, number), checkpoint)
    store.load()
    return store.table(f"{vault.feed}_vault")
