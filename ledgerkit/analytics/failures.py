"""Predict transaction failures from features available before execution."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import Export
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.grouping import summarize
from ledgerkit.session import fresh_path, materialize_and_measure

HOLDOUT_DAYS = 7
NUM_HASHED_FEATURES = 2**15

_MIN_PROBABILITY = 1e-6
_FEATURE_EXPRS = {
    "method": "coalesce(method_id, 'none')",
    "target": "coalesce(to_address, 'none')",
    "gas": "floor(2 * log2(double(gas_limit) + 1))",
    "tip": "coalesce(floor(log10(double(max_priority_fee_per_gas) + 1)), -1)",
    "pays": "value > 0",
}
# Include interaction terms because a low gas limit or tip only affects some methods.
_FEATURE_TERMS = (
    *((feature,) for feature in _FEATURE_EXPRS),
    ("method", "gas"),
    ("method", "tip"),
    ("pays", "gas"),
)


def train(transactions: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression, aggregating identical examples into weighted rows."""
    grouped = summarize(
        _extract_features(transactions),
        [*_FEATURE_EXPRS, "failed"],
        "count(*) AS weight",
    )
    examples = grouped.selectExpr(
        _feature_terms_expr(), "double(failed) AS label", "weight"
    )
    # Add one featureless example per class so the fit is defined if either or both are missing.
    prior = transactions.sparkSession.range(0, 2, 1, 1).selectExpr(
        "array()", "double(id)", "1L"
    )
    examples, total_weight = materialize_and_measure(
        examples.union(prior), "sum(weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(_hash_features(examples)).save(model_path)


def score(transactions: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's predicted ``failure_probability`` and actual ``failed`` label."""
    model = LogisticRegressionModel.load(model_path)
    terms = _extract_features(transactions).selectExpr(
        "hash", "block_date", "failed", _feature_terms_expr()
    )
    scored = model.transform(_hash_features(terms)).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    clipped_expr = (
        f"least(greatest(chance, {_MIN_PROBABILITY}), {1 - _MIN_PROBABILITY}D)"
    )
    return scored.selectExpr(
        "hash", "block_date", "failed", f"{clipped_expr} AS failure_probability"
    )


def predict_transaction_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all but the last seven dates, then score the holdout dates."""
    transactions = Export(spark, data_dir)["evm_transactions"]
    dates = transactions.select("block_date").distinct().orderBy(F.desc("block_date"))
    holdout_start = min((day for day, in dates.take(HOLDOUT_DAYS)), default=date.max)
    is_holdout = f"block_date >= DATE '{holdout_start}'"
    model_path = fresh_path(spark, "failure_model")
    train(transactions.filter(f"NOT {is_holdout}"), model_path)
    return score(transactions.filter(is_holdout), model_path)


def _extract_features(transactions: DataFrame) -> DataFrame:
    features = (f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    return select_distinct_by(
        transactions, ["hash"], "block_date", "NOT success AS failed", *features
    )


def _feature_terms_expr() -> str:
    terms = (
        f"'{'+'.join(term)}=' || string(struct({', '.join(term)}))"
        for term in _FEATURE_TERMS
    )
    return f"array({', '.join(terms)}) AS terms"


def _hash_features(rows: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hashing_tf.transform(rows)
