"""Forecast next-hour edit counts for consistently active pages by fitting the residual of a weighted mean."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from feedtide.functions import evaluate_once
from feedtide.functions.series import weighted_mean
from feedtide.functions.times import HOUR
from feedtide.operators.series import PAGE_KEYS, page_panes, build_active_series_history
from feedtide.session import materialize

# ``calm`` is the series clipped to its third highest hourly count, as isolated spikes predict the next hour poorly.
FEATURES = (
    "baseline",
    weighted_mean("calm"),
    "calm[0]",
    "calm[1]",
    "calm[2]",
    "counts[0] - calm[0]",
)


@dataclass(frozen=True)
class ForecastModel:
    """A linear model over `FEATURES` that corrects the baseline. With no weights, it predicts the baseline."""

    weights: tuple[float, ...] = ()

    def forecast(self, series: DataFrame) -> DataFrame:
        """Add ``baseline`` and ``forecast`` columns to hourly series."""
        terms = [
            "baseline",
            *(f"{weight!r}D * inputs[{i}]" for i, weight in enumerate(self.weights)),
        ]
        return _add_feature_inputs(series).selectExpr(
            "* EXCEPT (inputs)", f"greatest({' + '.join(terms)}, 0D) AS forecast"
        )


def fit(series: DataFrame) -> ForecastModel:
    """Fit a model on hourly series labelled with the next hour's ``actual`` count.

    Variance grows with the count, so high-volume pages are down-weighted to keep one from dominating the fit.
    """
    train_df = _add_feature_inputs(series).selectExpr(
        "inputs", "actual - baseline AS label", "1 / (1 + baseline) AS weight"
    )
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return ForecastModel()
    estimator = LinearRegression(
        solver="normal", weightCol="weight", fitIntercept=False, regParam=1e-3
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("inputs")))
    return ForecastModel(tuple(model.coefficients.toArray().tolist()))


def train_and_forecast(edits: DataFrame, split_ms: int, hours: int) -> DataFrame:
    """Train on edits up to ``split_ms``, then forecast one hour ahead from each of the next ``hours`` whole hours."""
    next_hour_counts = page_panes(edits, HOUR).selectExpr(
        *PAGE_KEYS, f"tick_ms - {HOUR}L AS tick_ms", "count AS actual"
    )
    series = materialize(
        build_active_series_history(edits, HOUR)
        .filter(f"tick_ms < {split_ms + hours * HOUR}L")
        .join(next_hour_counts, [*PAGE_KEYS, "tick_ms"], "left")
        .fillna({"actual": 0}),
        "hourly-series",
    )
    model = fit(series.filter(f"tick_ms <= {split_ms - HOUR}L"))
    return model.forecast(series.filter(f"tick_ms >= {split_ms}L")).selectExpr(
        "tick_ms", *PAGE_KEYS, "baseline", "actual", "forecast"
    )


def _add_feature_inputs(series: DataFrame) -> DataFrame:
    return (
        series.selectExpr(
            "*",
            f"{weighted_mean('counts')} AS baseline",
            evaluate_once("sort_array(counts, false)[2]", "cap"),
        )
        .selectExpr("*", "transform(counts, c -> least(c, cap)) AS calm")
        .selectExpr("* EXCEPT (cap, calm)", f"array({', '.join(FEATURES)}) AS inputs")
    )
