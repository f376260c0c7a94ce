"""Grouped analytics over a table of votes on posts.

A vote has ``id, post_id, vote_type_id, user_id, creation_time``; the same vote may be delivered more
than once as identical rows. Counting distinct posts or voters makes the results independent of
repeated deliveries without a separate deduplication pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.operators.sketches import approx_distinct_by_key
from spindle.operators.similarity import approx_self_join_occurrences, self_join_occurrences

VOTE_COLUMNS = ["id", "post_id", "vote_type_id", "user_id", "creation_time"]


def load_votes(votes: DataFrame) -> DataFrame:
    """One row per vote id; repeated deliveries (identical rows) collapse into one."""
    return votes.select(*VOTE_COLUMNS).dropDuplicates(["id"])


def voters_by_post(votes: DataFrame, vote_type: int = 5, more_than: int = 10) -> DataFrame:
    """``post_id, user_ids``: posts with more than ``more_than`` distinct voters of one vote type.

    Repeated votes are dropped and voters counted as rows; only posts above the bar gather theirs in an array.
    """
    voters = voter_occurrences(votes, vote_type)
    many = voters.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)
    return (
        voters.join(many, "set_id", "left_semi")
        .groupBy(F.col("set_id").alias("post_id"))
        .agg(F.array_sort(F.collect_list("token")).alias("user_ids"))
    )


def vote_records(votes: DataFrame) -> DataFrame:
    """``post_id, voters, votes_by_type, totals``: everything about a post's votes as one nested record.

    ``voters`` are its distinct identified voters in numeric order, ``votes_by_type`` counts distinct votes
    per type, and ``totals`` holds the numbers of votes and voters.
    """
    per_type = votes.select("id", "post_id", "vote_type_id").distinct().groupBy("post_id", "vote_type_id").agg(F.count(F.lit(1)).alias("n"))
    types = per_type.groupBy("post_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("vote_type_id", "n")))).alias("votes_by_type"), F.sum("n").alias("votes")
    )
    known = votes.where(F.col("user_id").isNotNull()).select("post_id", "user_id").distinct()
    voters = known.groupBy("post_id").agg(F.array_sort(F.collect_list("user_id")).alias("voters"))
    found = F.coalesce("voters", F.array().cast("array<bigint>"))
    return types.join(voters, "post_id", "left").select(
        "post_id", found.alias("voters"), "votes_by_type", F.struct("votes", F.size(found).cast("bigint").alias("voters")).alias("totals")
    )


def vote_type_post_counts(votes: DataFrame) -> DataFrame:
    """``vote_type_id, n_posts``: distinct posts per vote type."""
    return (
        votes.select("vote_type_id", "post_id")
        .distinct()
        .groupBy("vote_type_id")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def monthly_votes(votes: DataFrame) -> DataFrame:
    """``month, vote_type_id, n_votes, n_posts``: votes and distinct posts by the month a vote was cast in.

    The month is the first day of the month in ``creation_time`` as written, without a time-zone shift;
    a time that does not begin with a calendar date has a null month.
    """
    day = F.regexp_extract(F.col("creation_time").cast("string"), "^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")
    cast = load_votes(votes).select(F.trunc(day, "month").alias("month"), "vote_type_id", "post_id")
    return cast.groupBy("month", "vote_type_id").agg(
        F.count(F.lit(1)).alias("n_votes"), F.count_distinct("post_id").alias("n_posts")
    )


def top_counts(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k rows with the greatest ``value``, ties by ascending ``key``, in that order."""
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.withColumn("_r", F.row_number().over(w)).orderBy("_r").select(key, value)


def top_vote_types(votes: DataFrame, k: int = 5) -> DataFrame:
    """``vote_type_id, n_posts``: the k vote types used on the most distinct posts."""
    return top_counts(vote_type_post_counts(votes), "vote_type_id", "n_posts", k)


def voter_occurrences(votes: DataFrame, vote_type: int = 5) -> DataFrame:
    """``set_id, token``: each post (as set_id) with each distinct identified voter of one vote type."""
    voters = votes.where((F.col("vote_type_id") == vote_type) & F.col("user_id").isNotNull())
    return voters.select(F.col("post_id").alias("set_id"), F.col("user_id").alias("token")).distinct()


def similar_posts_by_voters(votes: DataFrame, threshold: float = 0.5, vote_type: int = 5) -> DataFrame:
    """``post_id1, post_id2, similarity``: post pairs whose voter sets have Jaccard >= threshold.

    Voter sets stay as (post, voter) rows throughout; no post's voters are gathered into one array.
    """
    return self_join_occurrences(voter_occurrences(votes, vote_type), threshold, "post_id1", "post_id2")


def approx_similar_posts_by_voters(votes: DataFrame, threshold: float = 0.5, vote_type: int = 5) -> DataFrame:
    """Similar post pairs found by MinHash LSH and verified exactly (no wrong pair, few missed)."""
    return approx_self_join_occurrences(voter_occurrences(votes, vote_type), threshold, "post_id1", "post_id2")


def approx_distinct_voters_by_post(votes: DataFrame, lg_k: int = 14) -> DataFrame:
    """``post_id, approx_voters``: HyperLogLog estimate of distinct identified voters per post."""
    return approx_distinct_by_key(votes, "post_id", "user_id", "approx_voters", lg_k)
