"""Misspelt search keywords, found without comparing all pairs.

If at most d edits turn one word into another, then cutting the second into
d + 1 pieces leaves at least one of them whole in the first, moved by at most
d places. So popular keywords are filed under their pieces, and every keyword
looks up the same pieces at those places. The number of lookups for a keyword
does not depend on its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many times more users a keyword needs to count as the right spelling.
POPULAR_TIMES = 10
#: Keywords shorter than this may be one edit away, others two.
TWO_EDITS_FROM = 5


def keyword_users(actions: DataFrame) -> DataFrame:
    """How many users searched for each keyword."""
    searches = actions.where("search_keyword is not null and user_id is not null").select("search_keyword", "user_id")
    return searches.distinct().groupBy("search_keyword").agg(F.count("*").alias("user_count"))


def _filed(keywords: DataFrame) -> DataFrame:
    """Every keyword under each of its pieces, cut in two and in three."""
    size = F.length("suggestion")
    cut = (
        keywords.withColumn("pieces", F.explode(F.array(F.lit(2), F.lit(3))))
        .where(size >= F.col("pieces"))
        .withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
        .withColumn("size", size)
    )
    start, end = (F.expr(f"cast({at} * size div pieces as int)") for at in ("piece", "(piece + 1)"))
    return cut.withColumn("text", F.substring("suggestion", start + 1, end - start))


def _looked_up(keywords: DataFrame) -> DataFrame:
    """The pieces that a keyword shares with its neighbours, if it has any."""
    size = F.length("search_keyword")
    places = (
        keywords.withColumn("pieces", F.when(size < TWO_EDITS_FROM, 2).otherwise(3))
        .withColumn("size", F.explode(F.sequence(size - F.col("pieces") + 1, size + F.col("pieces") - 1)))
        .withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
        .withColumn("moved", F.explode(F.expr("sequence(1 - pieces, pieces - 1)")))
        .withColumn("start", F.expr("cast(piece * size div pieces as int) + moved"))
        .withColumn("end", F.expr("cast((piece + 1) * size div pieces as int) + moved"))
        .where((F.col("start") >= 0) & (F.col("end") <= size))
    )
    text = F.substring("search_keyword", F.col("start") + 1, F.col("end") - F.col("start")).alias("text")
    return places.select("search_keyword", "user_count", "pieces", "size", "piece", text)


def misspellings(keywords: DataFrame, times: int = POPULAR_TIMES) -> DataFrame:
    """Keywords that are close to one with at least ``times`` as many users.

    ``keywords`` is ``keyword_users`` output. Close means one or two edits and
    fewer than half the keyword's length. Each is given the neighbour with the
    most users; ties go to fewer edits, then to the smaller text.
    """
    popular = keywords.where(F.col("user_count") >= times).select(
        F.col("search_keyword").alias("suggestion"), F.col("user_count").alias("suggestion_user_count")
    )
    edits = F.levenshtein("search_keyword", "suggestion")
    close = (
        _looked_up(keywords)
        .join(_filed(popular), ["pieces", "size", "piece", "text"])
        .where(F.col("suggestion_user_count") >= times * F.col("user_count"))
        .withColumn("edit_distance", edits)
        .where((F.col("edit_distance") < F.col("pieces")) & (2 * F.col("edit_distance") < F.length("search_keyword")))
        .where("edit_distance > 0")
    )
    best = F.min(F.struct((-F.col("suggestion_user_count")).alias("fewest"), "edit_distance", "suggestion")).alias("best")
    return close.groupBy("search_keyword", "user_count").agg(best).select(
        "search_keyword", "user_count", "best.suggestion", "best.edit_distance", (-F.col("best.fewest")).alias("suggestion_user_count")
    )
