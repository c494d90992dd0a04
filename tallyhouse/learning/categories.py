"""Suggest expense categories from report text, purchase amount and attendee count."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)

from tallyhouse.expenses.claims import (
    with_normalised_category_and_currency,
    with_amount_usd,
)
from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.learning.saving import CUTOFF, save_model
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import repartition_if_needed
from tallyhouse.sources import Source, open_store

NUM_HASH_FEATURES = 2**14

# Non-text features: the amount and attendee count, bucketed on a logarithmic scale.
_PURCHASE_TERMS = """array(
    'amount=' || int(2 * log1p(abs(amount_usd))),
    'attendees=' || int(log2(1 + abs(bigint(attendees_count))))
)"""


def suggest_missing_category(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
    choices: int = 50,
) -> DataFrame:
    """Suggest a category for uncategorised expenses and for all expenses from ``cutoff`` onward.

    Trains a naive Bayes model on earlier expenses in the ``choices`` most frequent categories.
    Each report is scored independently and the most confident prediction per expense is used, so
    an expense's reports are never collected together. Publishes the model and
    ``category_suggestions``.
    """
    store = open_store(spark, source, target)
    is_training = (col("category") != "") & (
        col("transaction_date") < timestamp_literal(cutoff)
    )
    expenses = (
        with_amount_usd(with_normalised_category_and_currency(store["expenses"]))
        .withColumn("is_training", is_training)
        .select(
            "expense_id", "category", "is_training", "amount_usd", "attendees_count"
        )
    )
    counts = expenses.where("is_training").groupBy("category").count()
    labels = [
        row.category for row in counts.orderBy(desc("count"), "category").take(choices)
    ]

    with store.change() as draft:
        if labels:
            examples = _build_examples(expenses, store["expense_reports"])
            label = array_position(lit(labels), col("category")) - 1
            training = (
                examples.where("is_training")
                .withColumn("label", label)
                .where("label >= 0")
            )
            model = save_model(
                draft, "category", NaiveBayes(smoothing=0.1).fit(training)
            )
            draft.marks["model.category.labels"] = labels
            scored = model.transform(examples.where("NOT is_training"))
            predicted_category = get(lit(labels), col("prediction").cast("int"))
            confidence = array_max(vector_to_array("probability"))
            suggested = max_by(
                predicted_category, struct(confidence, predicted_category)
            )
        else:
            scored, suggested = expenses, F.max(lit(None).cast("string"))
        was_empty = expr("category = '' AS was_empty")
        suggestions = scored.groupBy("expense_id", was_empty).agg(
            suggested.alias("suggested")
        )
        draft.replace("category_suggestions", suggestions)
    return store["category_suggestions"]


def _build_examples(expenses: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one ``features`` row per report matched to an expense, plus one per unclaimed expense."""
    report_text = lower(concat_ws(" ", "report_name", "report_purpose"))
    tokens = array_distinct(regexp_extract_all(report_text, lit(r"\p{L}+"), 0))
    claimed = lookup(repartition_if_needed(reports), expenses, "expense_id")
    unclaimed = expenses.join(
        reports.select("expense_id").distinct(), "expense_id", "left_anti"
    )
    terms = concat(tokens, expr(_PURCHASE_TERMS))
    examples = union_all([claimed, unclaimed]).withColumn("terms", terms)
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(examples)
