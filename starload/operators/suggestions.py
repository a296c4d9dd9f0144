"""What to play next: songs heard in the same sessions, and songs that suit a listener."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.identity import assign_identity
from starload.operators.ranking import rank_unseen
from starload.operators.star import filter_plays

SONG = ["artist", "song"]
SESSION = ["session_id", "user_id"]


def related_songs(events: DataFrame, k: int = 10, share: int = 500) -> DataFrame:
    """``artist, song, rank, related_artist, related_song, sessions``: the ``k`` songs most often heard with each song.

    Two songs are related by every session that has plays of both, however often. Ties go to
    the smallest artist, then song. Songs are numbered in that order first, so that pairs are
    counted and ranked as two numbers each.

    A session of n songs gives n * (n - 1) / 2 pairs. Sessions of more than ``share`` songs are
    dealt over several tasks: each song goes to one of a session's parts and meets
    all others there, so no task has to pair a whole large session.
    """
    plays = filter_plays(events).select(*SESSION, *SONG).dropna().distinct()
    # Numbers follow the order of the ranges, so a smaller name has a smaller number.
    numbers = assign_identity(plays.select(*SONG).distinct().repartitionByRange(*SONG), "n")
    heard = plays.join(numbers, SONG).select(*SESSION, "n")
    sizes = heard.groupBy(*SESSION).agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts"))
    dealt = heard.join(sizes, SESSION)
    one = dealt.select(*SESSION, F.pmod(F.hash("n"), "parts").alias("part"), F.col("n").alias("a"))
    others = dealt.select(*SESSION, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("n").alias("b"))
    pairs = one.join(others, [*SESSION, "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "sessions")
    best = Window.partitionBy("a").orderBy(F.desc("sessions"), "b")
    top = both_ways.select("p.*", "sessions").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = lambda number, prefix: numbers.select(F.col("n").alias(number), *[F.col(c).alias(prefix + c) for c in SONG])
    return top.join(named("a", ""), "a").join(named("b", "related_"), "b").select(
        *SONG, "rank", "related_artist", "related_song", "sessions"
    )


def recommend_songs(plays: DataFrame, k: int = 10, rank: int = 8, regularization: float = 1.0, confidence: float = 1.0) -> DataFrame:
    """``user_id, rank, song_id``: for every listener the ``k`` songs that suit best among those not heard yet.

    ``plays`` holds one row per play (``user_id, song_id``, no nulls). A factorization of the listener by song
    matrix (alternating least squares for implicit feedback) learns ``rank`` traits of each song
    and listener. Fewer songs are given only to a listener who has fewer left.
    """
    heard = plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")).checkpoint()
    numbers = assign_identity(heard.select("song_id").distinct(), "item")
    ratings = heard.join(numbers, "song_id").select("user_id", "item", "plays").checkpoint()
    if ratings.isEmpty():
        return heard.select("user_id", F.lit(0).alias("rank"), "song_id")
    model = ALS(
        userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
        regParam=regularization, alpha=confidence, seed=7,
    ).fit(ratings)
    top = rank_unseen(model.userFactors, model.itemFactors, ratings.select("user_id", "item"), k)
    return top.join(numbers, "item").select("user_id", "rank", "song_id")
