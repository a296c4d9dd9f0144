"""Which listeners are likely to cancel, learned from what they did before a point in time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
CANCEL_PAGE = "Cancellation Confirmation"
# Pages whose number of visits may tell something about a listener's mood.
PAGES = (
    "NextSong", "Home", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Logout", "Help",
    "Settings", "Upgrade", "Downgrade", "Submit Upgrade", "Submit Downgrade", "Cancel", "Error",
)


def listener_features(events: DataFrame, as_of: int) -> DataFrame:
    """``user_id`` and one number per feature, from events before ``as_of`` (epoch milliseconds) alone.

    Counts are taken as logarithms, so that one very busy listener doesn't set the scale.
    """
    before = events.where((F.col("ts") < as_of) & F.col("user_id").isNotNull())
    day = F.floor(F.col("ts") / DAY_MS)
    counts = {f"visits {p}": F.count_if(F.col("page") == p) for p in PAGES} | {
        "events": F.count(F.lit(1)), "sessions": F.count_distinct("session_id"), "active days": F.count_distinct(day),
    }
    return before.groupBy("user_id").agg(
        *[F.log1p(count.cast("double")).alias(name) for name, count in counts.items()],
        ((as_of - F.max("ts")) / DAY_MS).alias("days idle"),
        ((as_of - F.min("ts")) / DAY_MS).alias("days known"),
        F.coalesce((F.max_by("level", F.struct("ts", "level")) == "paid").cast("double"), F.lit(0.0)).alias("pays"),
    )


def churn_scores(events: DataFrame, as_of: int, regularization: float = 0.01) -> DataFrame:
    """``user_id, churned, score``: the probability that a listener cancels at or after ``as_of``.

    Covers listeners with an event before ``as_of`` who hadn't cancelled by then. ``churned`` tells
    whether they did later; a logistic regression learns from it. If all or none did, everyone's
    score is that share.
    """
    cancelled = events.where((F.col("page") == CANCEL_PAGE) & F.col("ts").isNotNull()).select("user_id", (F.col("ts") >= as_of).alias("later"))
    known = listener_features(events, as_of).join(cancelled.where("NOT later"), "user_id", "left_anti")
    later = cancelled.where("later").select("user_id", "later").distinct()
    rows = known.join(later, "user_id", "left").withColumn("churned", F.coalesce("later", F.lit(False))).drop("later")
    rows = rows.withColumn("label", F.col("churned").cast("double")).checkpoint()
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return rows.select("user_id", "churned", F.col("label").alias("score"))
    features = [c for c in rows.columns if c not in ("user_id", "churned", "label")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=regularization),
    ]).fit(rows)
    return model.transform(rows).select("user_id", "churned", vector_to_array("probability")[1].alias("score"))
