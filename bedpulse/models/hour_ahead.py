"""Hour-ahead models that predict a hospital's free bed count and its probability of being full."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar, Self

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import is_full
from bedpulse.functions.clock import HOUR, timestamp_ntz_literal
from bedpulse.models.cases import (
    TEST_PERIOD,
    build_examples,
    get_hourly_values,
    fit_seasonality,
    with_features,
)
from bedpulse.scratch import cached, materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.releases import current_release, publish_release
from bedpulse.sources.tables import load

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HourAheadModel(ABC):
    """Linear model with per-hospital seasonal profiles (`rhythms`) and weights (`parameters`)."""

    rhythms: DataFrame
    parameters: dict[str, float]

    # Default feature weights and intercept, used when the model cannot be fitted.
    UNTRAINED: ClassVar[dict[str, float]]

    @staticmethod
    @abstractmethod
    def label() -> Column:
        """Return the label column. Examples with a null label are excluded from fitting."""

    @staticmethod
    @abstractmethod
    def estimator() -> Predictor: ...

    @abstractmethod
    def outputs(self, score: Column) -> list[Column | str]:
        """Return the ground truth and prediction columns, given the linear `score`."""

    @abstractmethod
    def errors(self) -> dict[str, Column]:
        """Return per-row error expressions for the model and its baselines."""

    @classmethod
    def features(cls) -> list[str]:
        return [name for name in cls.UNTRAINED if name != "intercept"]

    @classmethod
    def train(cls, training_examples: DataFrame, model_path: str) -> Self:
        """Fit the model on already materialized examples, save it to `model_path` and return it.

        If the labels do not vary, keep the `UNTRAINED` weights and log a warning.
        """
        spark = training_examples.sparkSession
        feature_vector = array_to_vector(F.array(*cls.features())).alias("features")
        seasonality = materialize(fit_seasonality(training_examples), "rhythms").rows
        labelled = with_features(training_examples, seasonality).select(
            feature_vector, cls.label().alias("label")
        )
        with cached(labelled.where(F.isnotnull("label"))) as examples:
            label_mean, labels_vary = examples.selectExpr(
                "avg(label)", "min(label) < max(label)"
            ).first()
            weights = cls.UNTRAINED
            if labels_vary:
                fitted = cls.estimator().fit(examples)
                weights = dict(zip(cls.features(), fitted.coefficients.tolist()))
                weights["intercept"] = fitted.intercept
            else:
                log.warning(
                    "%s had nothing to learn from and stays untrained", cls.__name__
                )
        parameters = {
            **weights,
            "label_mean": label_mean or 0.0,
            "trained": bool(labels_vary),
        }
        columns = [F.lit(value).alias(name) for name, value in parameters.items()]
        parameters_df = spark.range(1, numPartitions=1).select(columns)
        publish_release(
            spark, model_path, {"rhythms": seasonality, "parameters": parameters_df}
        )
        return cls(seasonality, parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        """Load the latest model release from `model_path`."""
        release_dir = current_release(spark, model_path)
        parameters = spark.read.parquet(f"{release_dir}/parameters").first().asDict()
        return cls(spark.read.parquet(f"{release_dir}/rhythms"), parameters)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return one prediction per example, including for hospitals not seen during training."""
        terms = [F.col(name) * self.parameters[name] for name in self.features()]
        score = sum(terms, F.lit(self.parameters["intercept"]))
        features_df = with_features(examples, self.rhythms)
        return features_df.select(
            "hpid", "target_hour", "previous_hvec", *self.outputs(score)
        )

    def evaluate(self, predictions: DataFrame) -> Report:
        mean_errors = [
            F.avg(error).alias(name) for name, error in self.errors().items()
        ]
        metrics = (
            predictions.agg(F.count("*").alias("cases"), *mean_errors).first().asDict()
        )
        return {"trained": self.parameters["trained"], **metrics}


class BedForecast(HourAheadModel):
    """Forecasts free beds an hour ahead from the current count, seasonality and mean reversion."""

    UNTRAINED = {"drift": 0.0, "pull": 0.0, "intercept": 0.0}

    @staticmethod
    def label() -> Column:
        return F.col("change")

    @staticmethod
    def estimator() -> Predictor:
        return LinearRegression(solver="normal", regParam=1e-4)

    def outputs(self, score: Column) -> list[Column | str]:
        return [
            "actual_hvec",
            ((F.col("headroom") + score) * F.col("spread")).alias("forecast"),
        ]

    def errors(self) -> dict[str, Column]:
        actual = F.col("actual_hvec").cast("double")
        return {
            "absolute_error": F.abs(F.col("forecast") - actual),
            "absolute_error_of_no_change": F.abs(F.col("previous_hvec") - actual),
        }


class SaturationWarning(HourAheadModel):
    """Predicts the probability that a hospital has no free beds an hour ahead."""

    UNTRAINED = {
        "headroom": -3.0,
        "drift": 0.0,
        "pull": 0.0,
        "stuck": 0.0,
        "intercept": 0.0,
    }

    @staticmethod
    def label() -> Column:
        return is_full("actual_hvec").cast("double")

    @staticmethod
    def estimator() -> Predictor:
        return LogisticRegression(regParam=1e-4, tol=1e-3)

    def outputs(self, score: Column) -> list[Column | str]:
        probability = 1 / (1 + F.exp(-score))
        return [
            is_full("actual_hvec").alias("saturated"),
            probability.alias("probability"),
        ]

    def errors(self) -> dict[str, Column]:
        predictions = {
            "squared_error": F.col("probability"),
            "squared_error_of_constant_share": F.lit(self.parameters["label_mean"]),
            "squared_error_of_no_change": is_full("previous_hvec").cast("double"),
        }
        actual = F.col("saturated").cast("double")
        return {
            name: (prediction - actual) ** 2 for name, prediction in predictions.items()
        }


def _latest_hour(observations: DataFrame) -> datetime:
    (latest,) = observations.agg(F.max("created_at")).first()
    return (latest or datetime.now()).replace(minute=0, second=0, microsecond=0)


def train_and_evaluate(
    model_cls: type[HourAheadModel], observations: DataFrame, model_path: str
) -> tuple[DataFrame, Report]:
    """Train and save a model, holding out the last day. Return holdout predictions and metrics."""
    test_start = timestamp_ntz_literal(_latest_hour(observations) + HOUR - TEST_PERIOD)
    examples = materialize(
        build_examples(get_hourly_values(observations)), "cases"
    ).rows
    is_holdout = F.col("target_hour") >= test_start
    model = model_cls.train(examples.where(~is_holdout), model_path)
    predictions = model.predict(examples.where(is_holdout & F.isnotnull("actual_hvec")))
    report = model.evaluate(predictions)
    log.info("Tested %s: %s", model_cls.__name__, report)
    return predictions, report


def predict_next_hour(model: HourAheadModel, observations: DataFrame) -> DataFrame:
    """Predict the next hour for each hospital that reported in the latest hour."""
    recent = observations.where(
        F.col("created_at") >= timestamp_ntz_literal(_latest_hour(observations))
    )
    return model.predict(build_examples(get_hourly_values(recent)))


def hospital_bed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hour-ahead free bed model and return forecasts for the held-out last day."""
    observations = load(spark, data_dir, "er_realtime")
    return train_and_evaluate(
        BedForecast, observations, scratch_folder(spark, "model")
    )[0]


def next_hour_saturation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hour-ahead saturation model and return predictions for the held-out last day."""
    observations = load(spark, data_dir, "er_realtime")
    return train_and_evaluate(
        SaturationWarning, observations, scratch_folder(spark, "model")
    )[0]
