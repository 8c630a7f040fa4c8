"""Hospital status band transitions and saturation forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.beds import AVAILABLE, NEAR_SATURATION, NO_BAND, SATURATED, band
from bedpulse.functions.clock import STALE_AFTER
from bedpulse.operators.ordered import with_next_within
from bedpulse.plans.observations.table import HOSPITAL_TIMELINE, readings
from bedpulse.sources.tables import load

_NOT_SATURATED = (AVAILABLE, NEAR_SATURATION, NO_BAND)


def count_transitions(observations: DataFrame) -> DataFrame:
    """Return band transition counts and probabilities per phone region.

    Only consecutive readings at most `STALE_AFTER` apart count as a transition.
    """
    counts = (
        with_next_within(
            readings(observations, "region"), HOSPITAL_TIMELINE, ["hvec"], STALE_AFTER
        )
        .where(F.isnotnull("next"))
        .groupBy(
            "region", band().alias("from_band"), band("next.hvec").alias("to_band")
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("region", "from_band")
    )
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def forecast_saturation(transitions: DataFrame, num_polls: int = 12) -> DataFrame:
    """Return the probability of reaching 'saturated' within 1 to `num_polls` steps, per region.

    Each region is modelled as a Markov chain. A band's probability within n steps is the sum, over
    destination bands, of the transition probability times the destination's probability within
    n - 1 steps, which is 1 for 'saturated'.
    """
    transition_probs = [
        F.expr(
            f"sum(if(from_band = '{src}' AND to_band = '{dst}', probability, 0)) AS {src}_to_{dst}"
        )
        for src in _NOT_SATURATED
        for dst in (*_NOT_SATURATED, SATURATED)
    ]
    matrices = transitions.groupBy("region").agg(
        F.collect_set("from_band").alias("seen"), *transition_probs
    )

    def build_probability_sql(src: str) -> str:
        indirect_prob = " + ".join(
            f"{src}_to_{dst} * chance['{dst}']" for dst in _NOT_SATURATED
        )
        return f"least({src}_to_{SATURATED} + {indirect_prob}, 1)"

    initial = ", ".join(f"'{src}', 0D" for src in _NOT_SATURATED)
    step = ", ".join(f"'{src}', {build_probability_sql(src)}" for src in _NOT_SATURATED)
    probabilities = (
        f"reduce(sequence(1, polls_ahead), map({initial}), (chance, _) -> map({step}))"
    )
    return (
        matrices.withColumn("polls_ahead", F.expr(f"explode(sequence(1, {num_polls}))"))
        .selectExpr("*", f"explode({probabilities}) AS (from_band, probability)")
        .where("array_contains(seen, from_band)")
        .select("region", "from_band", "polls_ahead", "probability")
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count band transitions between polls, to validate the near-saturation threshold."""
    return count_transitions(load(spark, data_dir, "er_realtime"))


def band_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each band's probability of saturation within each of the next twelve polls."""
    return forecast_saturation(count_transitions(load(spark, data_dir, "er_realtime")))
