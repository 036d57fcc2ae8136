"""Audits of the stored bars and averages: rule checks, reconciliation and version conflicts.

Rules are evaluated with SQL three-valued logic: a rule holds only when its condition is
true, so a NULL operand never triggers a rule unless the rule says so explicitly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.columns import ma_length, version_key
from tickweave.operators import versions
from tickweave.plans import averages as avg_plans
from tickweave.plans import ticks as tick_plans
from tickweave.sources import tables

INT32_MAX = 2_147_483_647
MICROS = 1_000_000


def _violations(df: DataFrame, key, rules: dict[str, Column]) -> DataFrame:
    """One row per input row and rule whose condition is true."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in rules.items()])
    return (df.select(*key, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule")))


def bar_rules() -> dict[str, Column]:
    rdc, rof = F.col("real_data_count"), F.col("real_or_filled")
    size, vwap = F.col("size_per_sec"), F.col("vwap_price_per_sec")
    yp, pct = F.col("yesterday_price"), F.col("price_change_percentage")
    start, end, last = F.col("start"), F.col("end"), F.col("last_data_time")
    expected = (vwap - yp) / yp * F.lit(100.0)
    usable_close = yp.isNotNull() & (yp != 0)
    return {
        "label": ((rdc > 0) & (rof != "real"))
        | ((rdc.isNull() | (rdc == 0)) & (rof != "filled")),
        "idle_vwap": (size == 0) & (vwap != 0),
        "change": (usable_close & (F.abs(pct - expected) > 0.01))
        | (~F.coalesce(usable_close, F.lit(False)) & (pct != 0)),
        "window": ((F.unix_micros(end) - F.unix_micros(start)) != MICROS)
        | (last < start) | (last >= end),
        "overflow": (size > INT32_MAX) | (F.col("volume_till_now") > INT32_MAX),
    }


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars breaking a bar rule: label, idle VWAP, change, window or 32-bit overflow."""
    return _violations(avg_plans.kept_bars(spark, data_dir), ["symbol", "start"], bar_rules())


def average_rules() -> dict[str, Column]:
    n = ma_length("MA_type")
    wdc, rdc, fdc = (F.col("window_data_count"), F.col("real_data_count"),
                     F.col("filled_data_count"))
    cov, sma, total = F.col("count_of_vwap"), F.col("sma_value"), F.col("sum_of_vwap")
    length = F.unix_micros("end") - F.unix_micros("start")
    exact = "decimal(26,8)"
    return {
        "counts": ((rdc + fdc) != wdc) | (cov > rdc),
        "window": (length != n.cast("long") * F.lit(MICROS)) | (wdc > n) | (wdc < 1),
        # In decimals and without a division, so that a difference of exactly 0.005 passes.
        "sma": ((cov > 0) & (F.abs(sma.cast(exact) * cov.cast("decimal(10,0)")
                                   - total.cast(exact))
                             > cov.cast("decimal(10,0)") * F.lit(Decimal("0.005"))))
        | ((cov == 0) & ((sma != 0) | (total != 0))),
    }


def average_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored averages breaking an average rule: counts, window length or rounded mean."""
    return _violations(avg_plans.kept_averages(spark, data_dir),
                       ["symbol", "MA_type", "start"], average_rules())


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys only on one side, or on both with different counts, sizes, volumes or VWAP."""
    fields = ["real_data_count", "filled_data_count", "size_per_sec", "volume_till_now",
              "vwap_price_per_sec"]
    s = stored.select("symbol", "start", *[F.col(c).alias(f"s_{c}") for c in fields],
                      F.lit(True).alias("_s"))
    r = recomputed.select("symbol", "start", *[F.col(c).alias(f"r_{c}") for c in fields],
                          F.lit(True).alias("_r"))
    both = s.join(r, ["symbol", "start"], "full")
    unequal = None
    for c in fields[:4]:
        cond = ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
        unequal = cond if unequal is None else unequal | cond
    sv, rv = F.col("s_vwap_price_per_sec"), F.col("r_vwap_price_per_sec")
    vwap_diff = ((sv.isNull() != rv.isNull())
                 | (F.abs(sv - rv) > F.lit(1e-6) * F.greatest(F.abs(sv), F.abs(rv))))
    status = (F.when(F.col("_r").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(unequal | F.coalesce(vwap_diff, F.lit(False)), F.lit("different")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("symbol", "start", "status",
                    F.col("s_real_data_count").alias("stored_real"),
                    F.col("s_size_per_sec").alias("stored_size"),
                    F.col("s_vwap_price_per_sec").alias("stored_vwap"),
                    F.col("r_real_data_count").alias("recomputed_real"),
                    F.col("r_size_per_sec").alias("recomputed_size"),
                    F.col("r_vwap_price_per_sec").alias("recomputed_vwap")))


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar topic against bars recomputed from the tick topic, differences only."""
    return reconcile(avg_plans.kept_bars(spark, data_dir),
                     tick_plans.tick_bars(spark, data_dir))


def bar_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds published more than once, and whether the versions disagree.

    Disagreement is exact without comparing rows pairwise: a field disagrees when it is NULL
    in some versions only, or when its minimum and maximum differ.
    """
    decoded = versions.decode_bar_messages(tables.bar_log(spark, data_dir)).where("_accepted")
    fields = ["real_data_count", "size_per_sec", "vwap_price_per_sec", "volume_till_now"]
    aggs = [F.count(F.lit(1)).alias("records"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("current_time").alias("first_current_time"),
            F.max("current_time").alias("last_current_time"),
            F.max_by("offset", version_key("current_time", "offset")).alias("kept_offset")]
    for c in fields:
        aggs += [F.count(c).alias(f"_nn_{c}"), F.min(c).alias(f"_lo_{c}"),
                 F.max(c).alias(f"_hi_{c}")]
    grouped = decoded.groupBy("symbol", "start").agg(*aggs).where(F.col("records") >= 2)
    conflict = F.lit(False)
    for c in fields:
        nn = F.col(f"_nn_{c}")
        conflict = conflict | ((nn > 0) & (nn < F.col("records"))) | F.coalesce(
            F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(False))
    return grouped.select("symbol", "start", "records", "distinct_values",
                          conflict.alias("conflicting"), "first_current_time",
                          "last_current_time", "kept_offset")
