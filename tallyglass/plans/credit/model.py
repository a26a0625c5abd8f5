"""Logistic regression model of proposal approval probability, trained on past decisions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    when,
)

from tallyglass.functions.numbers import null_to_zero, ratio
from tallyglass.operators.sorting import asc
from tallyglass.operators.windows import with_window_measures, running_sum
from tallyglass.plans.credit.decisions import UNKNOWN_CUSTOMER_SCORE
from tallyglass.plans.credit.terms import has_status
from tallyglass.schemas import PROPOSAL_TYPES

# Knots of the piecewise linear credit score features: the slope may change at each one.
_SCORE_KNOTS = (400, 500, 600, 700)


def build_model_inputs(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each proposal's features and `label`: 1 approved/disbursed, 0 rejected, else null."""
    is_approved = col("status").isin("APPROVED", "DISBURSED")
    customer_features = customers.select(
        "customer_id", "credit_score", "monthly_income"
    )
    return proposals.join(customer_features, "customer_id", "left").select(
        "proposal_id",
        "status",
        "created_at",
        when(is_approved, 1).when(has_status("REJECTED"), 0).alias("label"),
        *(
            null_to_zero(value.cast("double")).alias(name)
            for name, value in _feature_columns().items()
        ),
    )


def fit(labelled_df: DataFrame) -> PipelineModel:
    """Fit the model by iteratively reweighted least squares, which needs few passes over data."""
    feature_names = list(_feature_columns())
    # Add one all-zero row per label so the fit is defined even if a class is missing from the data.
    prior_df = labelled_df.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("int").alias("label"),
        *(lit(0.0).alias(name) for name in feature_names),
    )
    training_df = labelled_df.select(prior_df.columns).unionByName(prior_df).persist()
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, tol=1e-3, predictionCol="probability"
    )
    try:
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        return Pipeline(stages=[assembler, regression]).fit(training_df)
    finally:
        training_df.unpersist()


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each proposal's predicted `probability`, with the credit `score` as a baseline."""
    return model.transform(features_df).select(
        "proposal_id", "label", "probability", "score"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate the predicted probability and the credit score baseline on the labelled rows.

    ROC AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties
    counting as half. It is computed from running counts to avoid materializing the pairs.
    """
    holdout_df = predictions.filter(isnotnull("label"))
    by_predictor = holdout_df.unpivot(
        "label", ["probability", "score"], "predictor", "value"
    )
    label_counts = by_predictor.groupBy("predictor", "value").agg(
        F.sum("label").alias("granted"), F.sum(1 - col("label")).alias("rejected")
    )
    cumulative_counts = with_window_measures(
        label_counts,
        {"rejected_so_far": running_sum("rejected")},
        [asc("value")],
        per=["predictor"],
        spread_like=by_predictor,
    )
    positives = F.sum("granted")
    negatives = F.sum("rejected")
    concordant_pairs = F.sum(
        col("granted") * (col("rejected_so_far") - col("rejected") / 2)
    )
    prediction_sum = F.sum(col("value") * (col("granted") + col("rejected")))
    return cumulative_counts.groupBy("predictor").agg(
        (positives + negatives).alias("cases"),
        ratio(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        ratio(positives, positives + negatives).alias("mean_label"),
        ratio(prediction_sum, positives + negatives).alias("mean_value"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name, with missing-value flags. Nulls are later set to 0."""
    score = coalesce("credit_score", lit(UNKNOWN_CUSTOMER_SCORE))
    log_amount, log_income, log_term = (
        log1p(when(col(name) >= 0, col(name)))
        for name in ("requested_amount", "monthly_income", "installment_count")
    )
    payment_to_income = ratio(
        ratio("requested_amount", "installment_count"), "monthly_income"
    )
    return {
        "score": score,
        **{
            f"score_over_{knot}": greatest(score - knot, lit(0))
            for knot in _SCORE_KNOTS
        },
        "score_unknown": isnull("credit_score"),
        "log_amount": log_amount,
        "amount_unusable": col("requested_amount") <= 0,
        "log_income": log_income,
        "income_unknown": log_income.isNull(),
        "log_term": log_term,
        "term_unknown": log_term.isNull(),
        "installment_burden": when(
            payment_to_income > 0, least(payment_to_income, lit(2.0))
        ),
        **{
            f"is_{product.lower()}": col("proposal_type") == product
            for product in PROPOSAL_TYPES[1:]
        },
    }
