"""Rank claims by anomaly score to select cases for audit.

Each signal is a surprisal in nats: the negative log-likelihood of the claim's value within its
peer group. Surprisals are additive, and the largest one tells the auditor what to check.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from tallyhouse.expenses.claims import with_amount_usd
from tallyhouse.functions.labels import first_matching_label
from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.joins import HotKeys, lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources import Source, Tables, open_tables
from tallyhouse.sources.folders import materialize

# Floor on the standard deviation, so that low-variance categories do not flag tiny deviations.
MIN_SPREAD = 0.25
# Pseudo-count for smoothing each claimant's category distribution towards the company's.
PRIOR_CLAIMS = 10
# Floor on the category share; without it, misspelled categories would outrank everything else.
MIN_SHARE = 0.001
# Extreme amounts are capped when computing the baselines.
_CAPPED_LOG_AMOUNT = "least(size, ln(1e6))"
# Leave-one-out: exclude the claim from the claimant's counts so it cannot lower its own score.
_SMOOTHED_CLAIMANT_SHARE = f"""(nvl(own_alike - 1, 0) + {PRIOR_CLAIMS} * category_share)
    / (nvl(own_claims - 1, 0) + {PRIOR_CLAIMS})"""


def _student_t_surprisal(deviation: str, scale: str) -> str:
    """Return SQL for the surprisal under a heavy-tailed Student's t with 9 degrees of freedom."""
    return f"5 * log1p(pow(({deviation}) / greatest({scale}, {MIN_SPREAD}), 2) / 9)"


ANOMALY_SIGNALS = {
    "amount": _student_t_surprisal("greatest(size - size_mean, 0)", "size_spread"),
    "claimant": f"IF(has_expense, -ln(greatest({_SMOOTHED_CLAIMANT_SHARE}, {MIN_SHARE})), 0)",
    "timing": _student_t_surprisal("delay - delay_mean", "delay_spread"),
    "no_expense": "IF(has_expense, 0, -ln(category_share))",
}
_PEER_GROUP_KEY = ["claimant", "kind"]


def score_unusual_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Score and rank every claim, with rank 1 for the most anomalous.

    The score sums three surprisals: the USD ``amount`` given the category, the category given the
    ``claimant``, and the ``timing`` (days from purchase to report) given the category. A claim
    with no matching expense has none of these and is scored by the rarity of ``no_expense``.
    """
    claims = materialize(_build_claim_features(open_tables(spark, source)))
    with_baselines = HotKeys(claims, _PEER_GROUP_KEY, "report_id").lookup(
        materialize(_compute_baselines(claims))
    )
    surprisals = {
        f"{name}_surprise": expr(f"round(nvl({sql}, 0), 4)")
        for name, sql in ANOMALY_SIGNALS.items()
    }
    max_surprisal = f"greatest({', '.join(surprisals)})"
    reason_rules = {"no_expense": "category IS NULL"}
    reason_rules |= {
        name: f"{name}_surprise = {max_surprisal}"
        for name in ANOMALY_SIGNALS
        if name not in reason_rules
    }
    scored = (
        with_baselines.withColumns(surprisals)
        .select("report_id", "employee_id", "category", "amount_usd", *surprisals)
        .withColumn("score", F.round(expr(" + ".join(surprisals)), 4))
        .withColumns(
            {
                "main_reason": first_matching_label(reason_rules),
                "usualness": -col("score"),
            }
        )
    )
    return number_rows(scored, "rank", ["usualness", "report_id"]).drop("usualness")


def _compute_baselines(claims: DataFrame) -> DataFrame:
    """Return category statistics and the claimant's claim counts for each claimant and category."""
    category_stats = claims.groupBy("kind").agg(
        (count("*") / max(claims.count(), 1)).alias("category_share"),
        expr(f"avg({_CAPPED_LOG_AMOUNT}) AS size_mean"),
        expr(f"stddev_pop({_CAPPED_LOG_AMOUNT}) AS size_spread"),
        avg("delay").alias("delay_mean"),
        stddev_pop("delay").alias("delay_spread"),
    )
    count_sql = "nullif(count_if(has_expense AND claimant.id IS NOT NULL), 0)"
    group_counts = materialize(
        claims.groupBy(_PEER_GROUP_KEY).agg(expr(f"{count_sql} AS own_alike"))
    )
    claimant_totals = group_counts.groupBy("claimant").agg(
        F.sum("own_alike").alias("own_claims")
    )
    return lookup(
        HotKeys(group_counts, "kind", "claimant").lookup(category_stats),
        claimant_totals,
        "claimant",
    )


def _build_claim_features(tables: Tables) -> DataFrame:
    """Return claims with log-scaled ``size`` and ``delay`` features.

    ``claimant`` and ``kind`` wrap the matched employee id and the category in structs, which
    makes them null-safe join keys.
    """
    expenses = with_amount_usd(tables["expenses"])
    reports_by_expense = HotKeys(tables["expense_reports"], "expense_id", "report_id")
    delay_days = "datediff(creation_date, transaction_date)"
    claims = reports_by_expense.lookup(expenses, "left").select(
        "report_id",
        "employee_id",
        normalise_text("expense_category").alias("category"),
        "amount_usd",
        expr("log1p(abs(amount_usd)) AS size"),
        expr(f"signum({delay_days}) * log1p(abs({delay_days})) AS delay"),
    )
    reports_by_employee = HotKeys(tables["expense_reports"], "employee_id", "report_id")
    employees = tables["employees"].selectExpr("employee_id", "employee_id AS id")
    return reports_by_employee.lookup(employees, "left", rows=claims).selectExpr(
        *claims.columns,
        "category IS NOT NULL AS has_expense",
        "struct(id) AS claimant",
        "struct(category) AS kind",
    )
