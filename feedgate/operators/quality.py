"""Quality gates over bronze: row rules, the row-count gate and their verdicts.

A load is the set of bronze rows sharing ``file_unique_key``. Two gates decide
whether a load may feed the clean view:

* a row rule gate: one bad row rejects its whole load (or, in row scope, only
  itself);
* a row-count gate: a load passes when its row count, repeats included, is at
  least ``ceil(k * sample stddev)`` of the row counts of all loads. There is no
  mean term, so equal counts give a threshold of 0, and with fewer than two
  loads the threshold is NULL and every load fails.

Per-load results are one aggregate over bronze (combined map-side), so the
shuffle carries one row per load per map task. The threshold is a window over that
per-load table, so sizes, bad rows and threshold together take one scan of bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, QualityRules
from feedgate.functions.text import decimal2, is_plain_decimal

# Reasons a row is bad, in report order.
REASONS = (
    "null_reporting_month",
    "null_loan_id",
    "null_business_key",
    "balance_not_numeric",
    "negative_balance",
    "rate_not_numeric",
    "rate_out_of_range",
)

_REQUIRED_FLAG = {
    "reporting_month": "null_reporting_month",
    "loan_id": "null_loan_id",
    "loan_id_reporting_month": "null_business_key",
}


def _flag_name(column: str) -> str:
    return _REQUIRED_FLAG.get(column, f"null_{column}")


def _bound(value: float) -> Column:
    return F.lit(str(value)).cast("decimal(38,2)")


def rate_text(rules: QualityRules) -> Column:
    return F.replace(F.col(rules.rate_column), F.lit("%"), F.lit(""))


def with_rule_flags(rows: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add one boolean per rule (never NULL), the parsed values and ``is_bad``."""
    balance = F.col(rules.balance_column)
    rate = rate_text(rules)
    balance_value = decimal2(balance)
    rate_value = decimal2(rate)
    flags = {_flag_name(c): F.col(c).isNull() for c in rules.required}
    flags["balance_not_numeric"] = balance.isNotNull() & ~is_plain_decimal(balance)
    flags["negative_balance"] = F.coalesce(balance_value < 0, F.lit(False))
    flags["rate_not_numeric"] = rate.isNotNull() & ~is_plain_decimal(rate)
    flags["rate_out_of_range"] = F.coalesce(
        (rate_value < _bound(rules.rate_low)) | (rate_value > _bound(rules.rate_high)), F.lit(False)
    )
    out = rows.withColumns({"balance_value": balance_value, "rate_value": rate_value})
    out = out.withColumns({name: F.coalesce(expr, F.lit(False)) for name, expr in flags.items()})
    any_bad = None
    for name in flags:
        any_bad = F.col(name) if any_bad is None else (any_bad | F.col(name))
    return out.withColumn("is_bad", any_bad)


def bad_row_condition(rules: QualityRules = QualityRules()) -> Column:
    """One boolean expression: the row breaks at least one rule."""
    balance = F.col(rules.balance_column)
    rate = rate_text(rules)
    balance_value = decimal2(balance)
    rate_value = decimal2(rate)
    terms = [F.col(c).isNull() for c in rules.required]
    terms += [
        balance.isNotNull() & ~is_plain_decimal(balance),
        balance_value < 0,
        rate.isNotNull() & ~is_plain_decimal(rate),
        (rate_value < _bound(rules.rate_low)) | (rate_value > _bound(rules.rate_high)),
    ]
    cond = None
    for t in terms:
        t = F.coalesce(t, F.lit(False))
        cond = t if cond is None else (cond | t)
    return cond


def rule_required_columns(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Rows missing a required value (only NULL counts), with one flag per column."""
    names = [_flag_name(c) for c in rules.required]
    flagged = bronze.select(
        "file_unique_key", "file_row_number", *[F.col(c).isNull().alias(_flag_name(c)) for c in rules.required]
    )
    cond = None
    for n in names:
        cond = F.col(n) if cond is None else (cond | F.col(n))
    return flagged.filter(cond)


def rule_negative_balance(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Rows whose numeric balance, rounded to two places, is below zero."""
    value = decimal2(F.col(rules.balance_column))
    return bronze.select(
        "file_unique_key", "file_row_number", rules.balance_column, value.alias("balance_value")
    ).filter(F.col("balance_value") < 0)


def rule_rate_range(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Rows whose numeric rate (percent signs removed), rounded to two places, is outside [lo, hi]."""
    value = decimal2(rate_text(rules))
    out = bronze.select("file_unique_key", "file_row_number", rules.rate_column, value.alias("rate_value"))
    return out.filter((F.col("rate_value") < _bound(rules.rate_low)) | (F.col("rate_value") > _bound(rules.rate_high)))


def bad_records(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every bronze row that breaks a rule, repeats kept, all bronze columns."""
    return bronze.filter(bad_row_condition(rules)).select(*BRONZE_COLUMNS)


def quarantine_records(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Bad rows with ``reasons``: the names of every rule each breaks, in report order."""
    flagged = with_rule_flags(bronze, rules)
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]))
    return flagged.filter("is_bad").select(*BRONZE_COLUMNS, reasons.alias("reasons"))


def rows_per_load(bronze: DataFrame) -> DataFrame:
    """``file_unique_key, file_name, record_count``: all rows of each load, bad and repeated included."""
    # Counting by load and name needs no sort of bronze, as taking the greatest name from its rows would.
    named = bronze.groupBy("file_unique_key", "file_name").agg(F.count(F.lit(1)).alias("record_count"))
    return named.groupBy("file_unique_key").agg(
        F.max("file_name").alias("file_name"), F.sum("record_count").alias("record_count")
    )


def count_threshold(k: float, size: str = "record_count") -> Column:
    """``ceil(k * sample stddev of size)`` over all rows of a table with one row per load; NULL below two loads."""
    deviation = F.stddev_samp(size).over(Window.partitionBy(F.lit(0)))
    return F.ceil(deviation * F.lit(k)).cast("bigint")


def row_count_threshold(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    return rows_per_load(bronze).withColumn("threshold", count_threshold(rules.count_k))


def _evaluation(count: Column, threshold: Column) -> Column:
    return F.when(count >= threshold, F.lit("Pass")).otherwise(F.lit("Fail"))


def row_count_verdict(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each load with its threshold and ``file_record_count_evaluation`` (Pass or Fail)."""
    out = row_count_threshold(bronze, rules)
    return out.withColumn("file_record_count_evaluation", _evaluation(F.col("record_count"), F.col("threshold")))


def load_gates(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per load with both gates: size, threshold, bad rows, verdicts and the reason.

    Columns: ``file_unique_key, file_name, loaded_at, record_count, threshold,
    bad_rows, count_pass, accepted, reject_reason``.
    """
    named = bronze.groupBy("file_unique_key", "file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(bad_row_condition(rules)).alias("bad_rows"),
    )
    per_load = named.groupBy("file_unique_key").agg(
        F.max("file_name").alias("file_name"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("record_count").alias("record_count"),
        F.sum("bad_rows").alias("bad_rows"),
    )
    gated = per_load.withColumn("threshold", count_threshold(rules.count_k)).withColumn(
        "count_pass", F.coalesce(F.col("record_count") >= F.col("threshold"), F.lit(False))
    )
    accepted = F.col("count_pass") & (F.col("bad_rows") == 0)
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(~F.col("count_pass") & (F.col("bad_rows") > 0), F.lit("both"))
        .when(~F.col("count_pass"), F.lit("low_count"))
        .otherwise(F.lit("bad_records"))
    )
    return gated.withColumn("accepted", accepted).withColumn("reject_reason", reason).select(
        "file_unique_key", "file_name", "loaded_at", "record_count", "threshold",
        "bad_rows", "count_pass", "accepted", "reject_reason",
    )


def exclude_low_count_loads(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Bronze rows of loads that pass the row-count gate, repeats kept."""
    passing = row_count_verdict(bronze, rules).filter(F.col("file_record_count_evaluation") == "Pass")
    return bronze.join(passing.select("file_unique_key"), "file_unique_key", "left_semi").select(*BRONZE_COLUMNS)


def exclude_bad_record_loads(bronze: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Bronze rows of loads that hold no bad row; each load is judged on its own rows."""
    bad_loads = bronze.filter(bad_row_condition(rules)).select("file_unique_key").distinct()
    return bronze.join(bad_loads, "file_unique_key", "left_anti").select(*BRONZE_COLUMNS)


def accepted_rows(bronze: DataFrame, rules: QualityRules = QualityRules(), scope: str = "load") -> DataFrame:
    """Rows that may feed the clean view.

    ``scope='load'``: rows of loads that pass both gates (one bad row rejects
    its load). ``scope='row'``: rows of loads that pass the count gate, minus
    the bad rows themselves.
    """
    gates = load_gates(bronze, rules)
    if scope == "load":
        keep = gates.filter("accepted").select("file_unique_key")
        return bronze.join(keep, "file_unique_key", "left_semi").select(*BRONZE_COLUMNS)
    if scope == "row":
        keep = gates.filter("count_pass").select("file_unique_key")
        rows = bronze.join(keep, "file_unique_key", "left_semi")
        return rows.filter(~bad_row_condition(rules)).select(*BRONZE_COLUMNS)
    raise ValueError(f"scope must be 'load' or 'row', got {scope!r}")
