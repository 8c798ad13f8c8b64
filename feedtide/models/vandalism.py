"""Score edits for vandalism before they are reverted, using a classifier trained on past reverts."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from feedtide.functions import exprs, quoted
from feedtide.functions.comments import is_english, is_vandalism_revert
from feedtide.functions.times import timestamp_literal
from feedtide.models import UNBOUNDED_MAX_ITER
from feedtide.operators.ordered import group_by_text
from feedtide.operators.reverts import find_reverted_edits
from feedtide.session import materialize, materialize_with_metrics

# Binary features computed from a single edit, as (column, regex) pairs.
FEATURE_PATTERNS = {
    "guest": ("username", r"\A(\d+(\.\d+){3}|\p{XDigit}*:[\p{XDigit}:]+)\z"),
    "bot": ("username", r"(?i)bot\b"),
    "numbered_account": ("username", r"\A\p{L}+\d+\z"),
    "has_summary": ("comment", r"\S"),
    "long_summary": ("comment", r"(?s)\A.{20}"),
    "one_word": ("comment", r"\A\S+\z"),
    "shouting": ("comment", r"\A(?=\P{Ll}*+\z)(?s).*?\p{Lu}{3}"),
    "exclaiming": ("comment", r"[!?]{2}"),
    "stuttering": ("comment", r"(\p{L}{1,2})\1\1"),
    "laughing": ("comment", r"(?i)\b(haha|hehe|lol\b|lmao)"),
    "names_section": ("comment", r"\A/\*"),
    "has_link": ("comment", r"\[\["),
    "outside_articles": ("page", r"\A[\p{L} ]+:\S"),
}
FEATURE_EXPRESSIONS = {
    name: f"{column} RLIKE {quoted(pattern)}"
    for name, (column, pattern) in FEATURE_PATTERNS.items()
}
FEATURE_EXPRESSIONS["is_revert"] = is_vandalism_revert()


@dataclass(frozen=True)
class VandalismModel:
    """A logistic regression model over `FEATURE_EXPRESSIONS`."""

    intercept: float
    weights: dict[str, float]

    def score(self, edits: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. Uses a plain SQL expression, so it also works on streaming DataFrames."""
        terms = [
            f"{self.intercept!r}D",
            *(
                f"if({FEATURE_EXPRESSIONS[name]}, {w!r}D, 0)"
                for name, w in self.weights.items()
            ),
        ]
        return edits.selectExpr("*", f"1 / (1 + exp(-({' + '.join(terms)}))) AS score")


def fit(train_df: DataFrame) -> VandalismModel:
    """Fit a model on edits with a ``label`` column. If either class is missing, the model predicts a constant score.

    Edits are pre-aggregated by feature vector and label, so the solver's input doesn't grow with history.
    """
    features_expr = f"array({', '.join(f'if({feature}, 1D, 0D)' for feature in FEATURE_EXPRESSIONS.values())}) AS signals"
    feature_counts, metrics = materialize_with_metrics(
        train_df.selectExpr(features_expr, "label").groupBy("signals", "label").count(),
        "signal-counts",
        "coalesce(sum(count * label), 0) AS reverted",
        "coalesce(sum(count * (1 - label)), 0) AS kept",
    )
    if not (metrics["reverted"] and metrics["kept"]):
        return VandalismModel(
            math.log((metrics["reverted"] + 1) / (metrics["kept"] + 1)), {}
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=UNBOUNDED_MAX_ITER, tol=1e-4
    )
    model = estimator.fit(
        feature_counts.withColumn("features", array_to_vector("signals"))
    )
    return VandalismModel(
        model.intercept,
        dict(zip(FEATURE_EXPRESSIONS, model.coefficients.toArray().tolist())),
    )


def train_and_score(edits: DataFrame, split_ms: int) -> DataFrame:
    """Train on data from before ``split_ms`` and score the changes first seen at or after it.

    Edits are deduplicated into changes by (channel, diff), keeping the earliest row. ``label`` is 1 if the
    change was reverted as vandalism. To avoid leakage, training labels use only reverts before the split.
    """
    change_keys = ["channel", "diff"]
    reverts = (
        find_reverted_edits(edits)
        .groupBy(*exprs("channel", "reverted_diff AS diff"))
        .agg(*exprs("min(timestamp) AS reverted_at"))
    )
    changes = materialize(
        group_by_text(edits.filter(f"{is_english()} AND diff != ''"), *change_keys)
        .agg(*exprs("min(struct(timestamp, page, username, comment)) AS first"))
        .selectExpr(*change_keys, "first.*")
        .join(reverts, change_keys, "left"),
        "changes",
    )
    train_df = changes.filter(f"timestamp < {timestamp_literal(split_ms)}")
    model = fit(
        train_df.selectExpr(
            "*", f"if(reverted_at < {timestamp_literal(split_ms)}, 1, 0) AS label"
        )
    )
    return model.score(
        changes.filter(f"timestamp >= {timestamp_literal(split_ms)}")
    ).selectExpr(*change_keys, "if(reverted_at IS NULL, 0, 1) AS label", "score")
