"""Detect accounts with anomalous listening behaviour, such as venues, bots and play farms."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    log,
    log2,
    pmod,
    rint,
    sqrt,
    when,
    xxhash64,
)

from playmart.functions.events import SONG_KEY, is_complete_play, all_not_null
from playmart.functions.timeparts import DAY_MS, HOUR_MS, floor_div
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

# SQL expressions over per-account counts, by feature name. Features are log-transformed before scoring.
FEATURES = {
    "plays": "plays",
    "plays_per_day": "plays / days",
    "plays_per_hour": "plays / hours",
    "plays_per_song": "plays / songs",
    "songs_per_artist": "songs / artists",
    "top_song_share": "top_song_plays / plays",
    "clock_hours": "clock_hours",
    "places": "places + 1",
}
# Added to the covariance diagonal so that a near-constant feature cannot produce unbounded scores.
_MIN_VARIANCE = 0.01
_INLIER_SIGMAS = 2.0
_REFITS = 2

LOOKALIKES = "lookalikes"
# Each MinHash trial hashes an account's songs into bins. The minimum hashes of the bins form its signature.
_TRIALS = 24
_BINS = 3
# The share of matching trials above which an account is flagged, and the song count that gives a trial half weight.
_LOOKALIKE_SHARE_THRESHOLD = 0.1
_HALF_EVIDENCE_SONGS = 4
# Signature matches only count above this multiple of the number expected from song popularity.
_MIN_LIFT = 20
# A song's rarity is packed into the low bits of its hash, so a single min() returns both.
_RARITY_MASK = 63


@dataclass(frozen=True)
class _MultivariateNormal:
    """A multivariate normal distribution of the features."""

    mean: np.ndarray
    precision: np.ndarray

    def terms(self) -> Column:
        """Return each feature's contribution to an account's squared Mahalanobis distance."""
        deltas = [f"(features[{n}] - {mean:.9f}D)" for n, mean in enumerate(self.mean)]
        dot_products = [
            " + ".join(f"{weight:.9f}D * {delta}" for weight, delta in zip(row, deltas))
            for row in self.precision
        ]
        return F.expr(
            f"array({', '.join(f'{delta} * ({dot})' for delta, dot in zip(deltas, dot_products))})"
        )

    def scored(self, accounts: DataFrame) -> DataFrame:
        squared = aggregate("terms", lit(0.0), lambda acc, x: acc + x)
        return accounts.withColumn("terms", self.terms()).withColumn(
            "score", sqrt(greatest(squared, lit(0.0)))
        )


def score_account_anomalies(
    logs: DataFrame, half_evidence_plays: int = 50, sigmas: float = 3.0
) -> DataFrame:
    """Compute an anomaly ``score`` for each listener from the Mahalanobis distance of their features.

    The fit uses all accounts, weighted by play count, with a weight of 0.5 at ``half_evidence_plays``. The same
    weight shrinks the distance, so a few unusual plays cannot flag an account. Play farm accounts may look small
    and normal individually, so accounts are also scored on how closely their songs match those of other accounts.

    An account is ``flagged`` if its score is as unlikely for a normal account as ``sigmas`` standard deviations.
    Its ``reason`` is then ``lookalikes``, or the feature that contributes most to its distance.
    """
    evidence = col("plays") / (col("plays") + half_evidence_plays)
    accounts = materialize(_build_features(logs).withColumn("evidence", evidence))
    scored = (
        _fit_robust_gaussian(accounts)
        .scored(accounts)
        .join(_compute_lookalike_shares(logs), "user_id", "left")
    )
    distance_score = col("score") * sqrt("evidence")
    lookalike_score = (
        col("twin_share") / _LOOKALIKE_SHARE_THRESHOLD * _sigmas_to_score(sigmas)
    )
    score = greatest(distance_score, lookalike_score)
    top_feature = lit(list(FEATURES))[array_position("terms", array_max("terms")) - 1]
    flagged = score > _sigmas_to_score(sigmas)
    reason = when(lookalike_score > distance_score, LOOKALIKES).otherwise(top_feature)
    result_columns = {
        "score": score,
        "flagged": flagged,
        "reason": when(flagged, reason),
    }
    return scored.withColumns(result_columns).select(
        "user_id", "plays", *result_columns
    )


def _compute_lookalike_shares(logs: DataFrame) -> DataFrame:
    """Compute each account's share of MinHash trials with far more signature matches than expected by chance.

    Accounts are only counted per signature, which avoids pairwise comparisons however large a play farm is.
    """
    user_songs = materialize(
        logs.filter(is_complete_play())
        .select("user_id", xxhash64(*SONG_KEY).alias("song"))
        .distinct()
    )
    num_users = user_songs.select("user_id").distinct().count()
    rarities = user_songs.groupBy("song").agg(
        rint(log2(num_users / count("*"))).cast("bigint").alias("rarity")
    )

    def min_hash_sql(trial: int, bin_index: int) -> str:
        hash_sql = f"xxhash64(song, {trial})"
        return f"min(if(pmod({hash_sql}, {_BINS}) = {bin_index}, {hash_sql} & ~{_RARITY_MASK} | rarity, NULL))"

    trials_sql = ", ".join(
        f"array({', '.join(min_hash_sql(trial, n) for n in range(_BINS))})"
        for trial in range(_TRIALS)
    )
    accounts = skew_join(user_songs, materialize(rarities), ["song"]).groupBy("user_id")
    accounts = accounts.agg(
        count("*").alias("songs"), F.expr(f"array({trials_sql})").alias("trials")
    )
    # A signature with an empty bin has too few songs to be informative, and its rarity is null.
    rarity = sum(
        col("drawn")[bin_index].bitwiseAND(_RARITY_MASK) for bin_index in range(_BINS)
    )
    signatures = accounts.select(
        "user_id", "songs", explode("trials").alias("drawn")
    ).withColumn("rarity", rarity)
    signatures = materialize(
        signatures.filter(all_not_null("rarity")).withColumn("drawn", xxhash64("drawn"))
    )
    matches = col("count") - 1
    expected_matches = num_users / F.pow(lit(2), "rarity")
    signature_counts = signatures.groupBy("drawn", "rarity").count()
    suspicious = materialize(
        signature_counts.filter(matches > _MIN_LIFT * expected_matches).select("drawn")
    )
    share = count("*") / _TRIALS * col("songs") / (col("songs") + _HALF_EVIDENCE_SONGS)
    return (
        skew_join(signatures, suspicious, ["drawn"], "left_semi")
        .groupBy("user_id", "songs")
        .agg(share.alias("twin_share"))
    )


def _build_features(logs: DataFrame) -> DataFrame:
    plays = logs.filter(is_complete_play())
    song_stats = (
        plays.groupBy("user_id", *SONG_KEY)
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            count("*").alias("songs"),
            count_distinct("artist").alias("artists"),
            F.max("count").alias("top_song_plays"),
        )
    )
    activity = plays.withColumns(
        {"hour": floor_div("ts", HOUR_MS), "day": floor_div("ts", DAY_MS)}
    )
    activity = activity.select("user_id", "location", "hour", "day")
    activity_stats = (
        activity.distinct()
        .groupBy("user_id")
        .agg(
            count_distinct("day").alias("days"),
            count_distinct("hour").alias("hours"),
            count_distinct(pmod("hour", lit(24))).alias("clock_hours"),
            count_distinct("location").alias("places"),
        )
    )
    features = array(*(log(F.expr(feature_sql)) for feature_sql in FEATURES.values()))
    return song_stats.join(activity_stats, "user_id").select(
        "user_id", "plays", features.alias("features")
    )


def _fit_robust_gaussian(accounts: DataFrame) -> _MultivariateNormal:
    """Fit a Gaussian, then refit on the inliers so that outliers cannot mask each other."""
    model = _fit_gaussian(accounts)
    for _ in range(_REFITS):
        model = _fit_gaussian(
            model.scored(accounts).filter(
                col("score") <= _sigmas_to_score(_INLIER_SIGMAS)
            )
        )
    return model


def _fit_gaussian(accounts: DataFrame) -> _MultivariateNormal:
    dim = len(FEATURES)
    row_indices, col_indices = np.triu_indices(dim)
    moment_exprs = [f"features[{n}]" for n in range(dim)]
    moment_exprs += [
        f"features[{i}] * features[{j}]" for i, j in zip(row_indices, col_indices)
    ]
    means = accounts.selectExpr(
        *(f"sum(evidence * {expr}) / sum(evidence)" for expr in moment_exprs)
    ).first()
    # The means are null only for empty input, in which case there is nothing to score.
    moments = np.nan_to_num(np.array(means, dtype=float))
    mean = moments[:dim]
    second_moments = np.zeros((dim, dim))
    second_moments[row_indices, col_indices] = second_moments[
        col_indices, row_indices
    ] = moments[dim:]
    return _MultivariateNormal(
        mean,
        np.linalg.inv(
            second_moments - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(dim)
        ),
    )


def _sigmas_to_score(sigmas: float) -> float:
    """Convert ``sigmas`` to the score with the same tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * len(FEATURES))
    return math.sqrt(len(FEATURES) * (1 - variance + sigmas * math.sqrt(variance)) ** 3)
