"""Exchange rates: the latest usable snapshot as a table of units per US dollar."""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.constants import DEFAULT_RATES

log = logging.getLogger(__name__)

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """``(fetched_at, rates)`` of the snapshots whose payload is an object with a ``rates`` object."""
    return (snapshots
            .select("fetched_at", F.from_json("payload", "variant").alias("doc"))
            .select("fetched_at",
                    F.expr("schema_of_variant(doc)").alias("doc_type"),
                    F.expr("try_variant_get(doc, '$.rates', 'map<string,variant>')").alias("rates"))
            .where(F.col("doc_type").startswith("OBJECT") & F.col("rates").isNotNull())
            .select("fetched_at", "rates"))


def daily_rates(snapshots: DataFrame) -> DataFrame:
    """``(currency, day, rate)``: each currency's rate on every UTC day since its first snapshot.

    A day has the latest rate fetched by its end.  The days of all currencies run to
    the day of the last usable snapshot, so the table grows with time, not with expenses.
    """
    members = usable_snapshots(snapshots).where(F.col("fetched_at").isNotNull()).select(
        "fetched_at", F.explode(F.map_entries("rates")).alias("e")).where(_is_number(F.col("e.value")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    fetched = members.groupBy(F.col("e.key").alias("currency"), day.alias("day")).agg(
        F.max_by(_as_double(F.col("e.value")), F.col("fetched_at")).alias("rate"))
    last = usable_snapshots(snapshots).select(day.alias("day")).agg(F.max("day")).first()[0]
    following = F.lead(F.date_sub("day", 1)).over(Window.partitionBy("currency").orderBy("day"))
    return fetched.withColumn("until", F.coalesce(following, F.lit(last).cast("date"))).select(
        "currency", F.explode(F.sequence("day", "until")).alias("day"), "rate")


def load_fx_rates(snapshots: DataFrame) -> DataFrame:
    """``(currency, rate, fetched_at)`` from the latest usable snapshot, else the defaults.

    A snapshot is usable when its payload is a JSON object whose ``rates`` member
    is an object.  Members whose value is not a number are skipped.  When no
    snapshot is usable the default rates come back with ``fetched_at`` NULL.
    The snapshot table stays small (one row per fetch), and the result has one
    row per currency of a single payload.
    """
    latest = usable_snapshots(snapshots).agg(F.max_by(F.struct("fetched_at", "rates"), "fetched_at").alias("snap"))
    members = F.filter(F.map_entries(F.col("snap.rates")), lambda e: _is_number(e["value"]))
    found = F.transform(members, lambda e: F.struct(e["key"].alias("currency"),
                                                    _as_double(e["value"]).alias("rate"),
                                                    F.col("snap.fetched_at").alias("fetched_at")))
    defaults = F.array(*[F.struct(F.lit(code).alias("currency"), F.lit(float(rate)).alias("rate"),
                                  F.lit(None).cast("timestamp").alias("fetched_at"))
                         for code, rate in DEFAULT_RATES.items()])
    chosen = F.when(F.col("snap").isNull(), defaults).otherwise(found)
    return latest.select(F.inline(chosen))


def _is_number(v: Column) -> Column:
    return F.call_function("schema_of_variant", v).rlike(_NUMBER_TYPE)


def _as_double(v: Column) -> Column:
    return F.call_function("variant_get", v, F.lit("$"), F.lit("double"))


class RateBook:
    """The current rates, checked for size and inlined into expressions when small.

    Rates come from one snapshot, so there is one row per currency.  Up to
    ``inline_limit`` rows are turned into a literal map that every task evaluates
    in generated code, with no join or shuffle.  A larger table is joined instead.
    """

    def __init__(self, rates: DataFrame, inline_limit: int = 10_000):
        self.table = rates
        rows = rates.limit(inline_limit + 1).collect()
        self.inline: dict[str, float] | None = None
        if len(rows) <= inline_limit:
            self.inline = {r["currency"]: r["rate"] for r in rows if r["currency"] is not None}
        self.used_defaults = bool(rows) and all(r["fetched_at"] is None for r in rows)
        if self.used_defaults:
            message = "no usable exchange-rate snapshot; using the default rates"
            log.warning(message)
            warnings.warn(message, RuntimeWarning, stacklevel=2)

    def _map(self) -> Column:
        if not self.inline:
            return F.create_map().cast("map<string,double>")
        pairs = []
        for code, rate in sorted(self.inline.items()):
            pairs += [F.lit(code), F.lit(rate).cast("double")]
        return F.create_map(*pairs)

    def _raw(self, df: DataFrame, currency: str, out: str) -> DataFrame:
        if self.inline is not None:
            return df.withColumn(out, F.try_element_at(self._map(), F.col(currency)))
        key = f"__{out}_code"
        side = self.table.select(F.col("currency").alias(key), F.col("rate").alias(out))
        return df.join(side, df[currency] == side[key], "left").drop(key)

    def attach(self, df: DataFrame, currency: str, out: str) -> DataFrame:
        """Add column ``out`` holding the rate of ``df[currency]``: NULL when unknown, or 0 and so no use for converting."""
        return self._raw(df, currency, out).withColumn(out, F.nullif(F.col(out), F.lit(0.0)))

    def known(self, df: DataFrame, currency: str, out: str) -> DataFrame:
        """Add boolean column ``out``: the currency is exactly a code of the current rates."""
        tmp = f"__{out}_rate"
        return self._raw(df, currency, tmp).withColumn(out, F.col(tmp).isNotNull()).drop(tmp)
