"""Predict claim approval so that low-probability claims can be reviewed first."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, when

from tallyhouse.expenses.exceptions import POLICY_RULES, enrich_claims
from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.learning.saving import CUTOFF, save_model
from tallyhouse.sources import Source, Tables, open_store
from tallyhouse.sources.folders import materialize

# To avoid target leakage, use only pre-decision data: no approver, payment or reimbursement fields.
FEATURES = (
    *POLICY_RULES.values(),
    "recorded > 0",
    "log1p(recorded)",
    "exception_count > 0",
    "is_receipt_required",
    "NOT receipt_attach",
    "NOT is_receipt_attach",
    "is_deleted_flag",
    "log1p(least(abs(amount_usd), 1000000))",
    "log1p(least(abs(datediff(creation_date, transaction_date)), 60))",
    "least(abs(datediff(creation_date, transaction_date)), 60)",
    "amount_usd IS NULL",
    "budget IS NULL",
)


def predict_report_approval(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on reports created before ``cutoff`` and predict approval probability for later ones.

    Publishes the logistic regression model, ``approval_scores``, and ``approval_model_quality``
    evaluated on the scored reports. If the training set lacks either class, every report gets the
    same probability.
    """
    store = open_store(spark, source, target)
    features = array_to_vector(array(*[f"feature_{n}" for n in range(len(FEATURES))]))
    examples = materialize(_build_examples(store)).withColumn("features", features)
    is_training = col("creation_date") < timestamp_literal(cutoff)
    training = examples.where(is_training)
    holdout = examples.where(~is_training)
    training_count, approved_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()

    with store.change() as draft:
        if 0 < approved_count < training_count:
            model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
            scored = save_model(draft, "approval", model).transform(holdout)
            probability = vector_to_array("probability")[1]
        else:
            scored, probability = holdout, lit(
                (approved_count + 1) / (training_count + 2)
            )
        scores = scored.select("report_id", probability.alias("probability"), "label")
        draft.replace("approval_scores", scores)
        draft.replace(
            "approval_model_quality",
            _evaluate_scores(draft["approval_scores"], training_count),
        )
    return store["approval_scores"].drop("label")


def _build_examples(tables: Tables) -> DataFrame:
    return enrich_claims(tables, "left").selectExpr(
        "report_id",
        "creation_date",
        "double(approve_date IS NOT NULL) AS label",
        *[
            f"zeroifnull(double({feature})) AS feature_{n}"
            for n, feature in enumerate(FEATURES)
        ],
    )


def _evaluate_scores(scores: DataFrame, training_count: int) -> DataFrame:
    # Round to three decimals so the evaluator sorts about 1,000 distinct scores, not one per report.
    rounded_scores = scores.select(
        "label", F.round("probability", 3).alias("rawPrediction")
    )
    auc = BinaryClassificationEvaluator().evaluate(rounded_scores)
    return scores.agg(
        lit(training_count).cast("bigint").alias("training_reports"),
        count("*").alias("scored_reports"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        expr("avg(pow(probability - label, 2)) AS brier_score"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("approved_share"),
    )
