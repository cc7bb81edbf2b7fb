"""Quality rules given by the caller, compiled into one aggregate per delivered file.

Each rule turns into a count of what failed and a total.  All counts of all files
come from one pass over the rows.  A rule whose count cannot be computed, be it
that its columns are missing or that its figures are NULL, gives ERROR for itself
alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``prepare`` adds the columns it needs, ``failed`` and ``total`` are aggregates, ``row_fails`` tells a failed row."""

    name: str
    warning: bool = field(default=False, kw_only=True)

    def prepare(self, rows: DataFrame, file_col: str) -> DataFrame:
        return rows

    def failed(self) -> Column:
        return F.count_if(self.row_fails())

    def total(self) -> Column:
        return F.count(F.lit(1))

    def row_fails(self) -> Column:
        return F.lit(False)


@dataclass(frozen=True)
class _ColumnsRule(Rule):
    columns: Sequence[str]

    def total(self) -> Column:
        return F.lit(len(self.columns)).cast("long")

    def column_fails(self, column: str) -> Column:
        raise NotImplementedError

    def most(self) -> Column:
        return F.lit(0)

    def failed(self) -> Column:
        return sum(((F.count_if(self.column_fails(c)) > self.most()).cast("long") for c in self.columns), F.lit(0).cast("long"))

    def row_fails(self) -> Column:
        return F.exists(F.array(*(F.coalesce(self.column_fails(c), F.lit(False)) for c in self.columns)), lambda x: x)


@dataclass(frozen=True)
class Nulls(_ColumnsRule):
    """Columns with more than ``most_percent`` of NULLs."""

    most_percent: float = 0.0

    def column_fails(self, column: str) -> Column:
        return F.col(column).isNull()

    def most(self) -> Column:
        return F.count(F.lit(1)) * (self.most_percent / 100)


@dataclass(frozen=True)
class InRange(_ColumnsRule):
    """Columns with a value below ``low`` or above ``high``; with ``low_fails``, also at ``low``.  NULLs pass."""

    low: float | None = None
    high: float | None = None
    low_fails: bool = False

    def column_fails(self, column: str) -> Column:
        value = F.col(column).try_cast("double")
        below = F.lit(False) if self.low is None else value <= self.low if self.low_fails else value < self.low
        return below if self.high is None else below | (value > self.high)


@dataclass(frozen=True)
class MaxLength(_ColumnsRule):
    """Columns with a text of more than ``most`` characters."""

    longest: int = 255

    def column_fails(self, column: str) -> Column:
        return F.length(column) > self.longest


@dataclass(frozen=True)
class KnownIn(Rule):
    """Rows whose ``column`` is NULL or not among the values of ``known``, its only column."""

    column: str
    known: DataFrame

    def prepare(self, rows: DataFrame, file_col: str) -> DataFrame:
        ids = self.known.toDF(f"_id_{self.name}").dropna().distinct().withColumn(f"_in_{self.name}", F.lit(True))
        return rows.join(ids, F.col(self.column) == F.col(f"_id_{self.name}"), "left").drop(f"_id_{self.name}")

    def row_fails(self) -> Column:
        return F.col(f"_in_{self.name}").isNull()


@dataclass(frozen=True)
class Unique(Rule):
    """Every row of a file that shares its ``keys`` with another row of it; NULL equals NULL."""

    keys: Sequence[str]

    def prepare(self, rows: DataFrame, file_col: str) -> DataFrame:
        return rows.withColumn(f"_rows_{self.name}", F.count(F.lit(1)).over(Window.partitionBy(file_col, *self.keys)))

    def row_fails(self) -> Column:
        return F.col(f"_rows_{self.name}") > 1


@dataclass(frozen=True)
class RatioOfSums(Rule):
    """The sum of one column over that of another lies outside ``low`` to ``high``."""

    column: str
    over: str
    low: float
    high: float

    def failed(self) -> Column:
        part, whole = (F.try_sum(F.col(c).try_cast("decimal(28,6)")).cast("double") for c in (self.column, self.over))
        return (~F.try_divide(part, whole).between(self.low, self.high)).cast("long")

    def total(self) -> Column:
        return F.lit(1).cast("long")


@dataclass(frozen=True)
class RowCount(Rule):
    """The number of rows is more than ``tolerance_percent`` off ``expected``."""

    expected: int
    tolerance_percent: float = 10.0

    def failed(self) -> Column:
        return (F.abs(F.count(F.lit(1)) - self.expected) * 100 > self.expected * self.tolerance_percent).cast("long")

    def total(self) -> Column:
        return F.lit(1).cast("long")


def checked_rows(rows: DataFrame, rules: Sequence[Rule], file_col: str) -> tuple[DataFrame, list[Rule]]:
    """``rows`` with the rules' own columns and ``failed_rules``, and the rules that can be computed."""
    usable = []
    for rule in rules:
        try:
            prepared = rule.prepare(rows, file_col)
            _ = prepared.groupBy(file_col).agg(rule.failed()).schema, prepared.select(rule.row_fails()).schema
        except AnalysisException:
            continue
        rows = prepared
        usable.append(rule)
    failed = F.array_compact(F.array(*(F.when(r.row_fails(), F.lit(r.name)) for r in usable))) if usable else F.array()
    return rows.withColumn("failed_rules", failed.cast("array<string>")), usable


def file_verdicts(rows: DataFrame, rules: Sequence[Rule], usable: Sequence[Rule], file_col: str, min_pass_rate: float) -> DataFrame:
    """One row per file and rule: (file, rule_name, status, failed_count, total_count, pass_rate, is_loaded)."""
    counts = rows.groupBy(file_col).agg(F.array(*(
        F.struct(F.lit(r.name).alias("rule_name"), F.lit("WARNING" if r.warning else "FAIL").alias("bad"),
                 (r.failed() if r in usable else F.lit(None)).cast("long").alias("failed"), (r.total() if r in usable else F.lit(None)).cast("long").alias("total"))
        for r in rules)).alias("results"))
    passed = F.size(F.filter("results", lambda r: r["failed"] == 0))
    rate = F.round(passed * 100.0 / len(rules), 2).cast("double")
    error = F.col("r.failed").isNull()
    return (counts.withColumn("pass_rate", rate).select(file_col, "pass_rate", F.explode("results").alias("r"))
            .select(file_col, "r.rule_name", F.when(error, "ERROR").when(F.col("r.failed") == 0, "PASS").otherwise(F.col("r.bad")).alias("status"),
                    F.when(error, 1).otherwise(F.col("r.failed")).alias("failed_count"), F.when(error, 1).otherwise(F.col("r.total")).alias("total_count"),
                    "pass_rate", (F.col("pass_rate") >= min_pass_rate).alias("is_loaded")))
