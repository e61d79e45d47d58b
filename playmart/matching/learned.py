"""Link unmatched plays to catalog songs with a weakly supervised model that needs no manual labels.

Names and durations are independent signals, so durations can label training data for a name model. A candidate
whose duration equals the played length to the millisecond is almost certainly a match, and one with a large
difference almost certainly is not. A logistic regression trained on these labels learns real misspellings from name
features alone. Its log odds are then updated with the duration evidence, so it still works when a length is
missing or slightly off. Synthetic catalog examples cover the case where lengths provide no labels: a song with a
word added is a positive example against itself, and a negative one against other songs.

An ``ask`` is a match query: a logged artist and song with no exact catalog match. An ``entry`` is a catalog song.
Their *core* names are the normalized artist and title, without featured artists or version suffixes.
Candidates are generated as ``ask_no`` and ``entry_no`` pairs, and only then joined to their full records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    rint,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.functions.text import (
    normalize_and_strip_accents,
    strip_featured_artists,
    strip_version_suffix,
)
from playmart.matching.fuzzy import MAX_EDITS, edit_distance_join
from playmart.models.logistic import fit_logistic, sigmoid
from playmart.operators.joins import SkewedKeys, fits_broadcast, skew_join, union_all
from playmart.operators.ranking import min_row_per_key
from playmart.plans.star import build_catalog_lookup
from playmart.scratch import materialize

# Maximum difference in seconds between catalog duration and played length for each ``fit`` category.
_DURATION_TOLERANCES = {"same": 0.0005, "close": 3.0, "far": math.inf}
_FEATURES = ("artist_likeness", "title_likeness", "weaker_likeness", "word_overlap")
# Number of songs sampled for synthetic training examples, which supplement the real ones and are never candidates.
CATALOG_EXAMPLES = 200
_PAIR_ID_COLUMNS = ("ask_no", "entry_no")
# Approximate ratio of broadcast size to stored size for numeric ids.
_UNPACKED_NUMBERS = 10


def predict_matches(
    logs: DataFrame, catalog: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return each unmatched artist and song with its play count, most likely catalog song and match ``probability``.

    Case, whitespace, accents, version suffixes and featured artists are normalized away. A song is then a candidate
    if its names are within ``MAX_EDITS`` edits, or if its artist or title matches along with either a word of the
    other field or the duration. Songs whose best candidate scores below ``min_probability`` are treated as
    missing from the catalog.
    """
    logged_songs = materialize(_aggregate_logged_songs(logs))
    lookup = build_catalog_lookup(catalog, "song_id", "artist_id", "duration")
    asks = materialize(
        _build_song_structs(
            logged_songs.join(
                lookup.select(*SONG_KEY).distinct(), list(SONG_KEY), "left_anti"
            ),
            "ask",
        )
    )
    entries = materialize(
        _build_song_structs(lookup.filter(all_not_null("song_id")).distinct(), "entry")
    )

    pairs = union_all(
        find_pairs(asks, entries)
        for find_pairs in (
            _pair_by_similar_name,
            _pair_by_shared_word,
            _pair_by_duration,
        )
    )
    pairs = materialize(
        _with_pair_features(_join_pair_details(pairs.distinct(), asks, entries))
    )
    hard_negatives = materialize(
        _with_pair_features(_sample_hard_negatives(asks, entries))
    )
    observed_pairs = pairs.unionByName(hard_negatives)
    labeled_pairs = observed_pairs.filter(col("fit") != "close").withColumn(
        "is_right", col("fit") == "same"
    )
    examples = union_all(
        df.select(*_FEATURES, "is_right")
        for df in (labeled_pairs, _build_catalog_examples(entries))
    )
    name_log_odds = fit_logistic(
        examples, _FEATURES, "is_right", penalty=1.0
    ).log_odds()

    exact_matches = logged_songs.join(
        lookup.groupBy(*SONG_KEY).agg(F.min("duration").alias("listed")), list(SONG_KEY)
    )
    duration_llr = _duration_log_likelihood_ratio(
        exact_matches.withColumn("fit", _duration_fit("duration", "listed")),
        observed_pairs.filter(name_log_odds < 0),
    )
    scored = pairs.withColumn(
        "probability", sigmoid(name_log_odds + duration_llr)
    ).withColumn("doubt", 1 - col("probability"))
    likely_matches = scored.filter(col("probability") >= min_probability)
    best_matches = min_row_per_key(
        likely_matches, ["ask"], ["doubt", "edits", "entry", "probability"]
    )
    return best_matches.select(
        "ask.artist",
        "ask.song",
        "ask.plays",
        "entry.song_id",
        "entry.artist_id",
        col("entry.artist").alias("artist_name"),
        col("entry.song").alias("title"),
        "probability",
    )


def _aggregate_logged_songs(logs: DataFrame) -> DataFrame:
    """Return the play count and most frequent positive length (as ``duration``) per logged artist and song."""
    length = when(col("length") > 0, col("length")).alias("length")
    length_counts = (
        logs.filter(all_not_null(*SONG_KEY)).groupBy(*SONG_KEY, length).count()
    )
    modal_length = F.max(when(all_not_null("length"), struct("count", "length")))[
        "length"
    ]
    return length_counts.groupBy(*SONG_KEY).agg(
        F.sum("count").alias("plays"), modal_length.alias("duration")
    )


def _build_song_structs(songs: DataFrame, name: str) -> DataFrame:
    """Pack each song and its core names into a struct, and add a row id that is stable only once materialized."""
    core_names = {
        "core_artist": strip_featured_artists(normalize_and_strip_accents("artist")),
        "core_title": strip_version_suffix(normalize_and_strip_accents("song")),
    }
    row_id = monotonically_increasing_id().alias(f"{name}_no")
    return songs.withColumns(core_names).select(struct("*").alias(name), row_id)


def _join_pair_details(
    pair_ids: DataFrame, asks: DataFrame, entries: DataFrame
) -> DataFrame:
    """Look up the ``ask`` and ``entry`` structs for each pair of ids."""
    pairs = pair_ids = materialize(pair_ids)
    for details, id_col in ((asks, "ask_no"), (entries, "entry_no")):
        if fits_broadcast(pair_ids, fan_out=_UNPACKED_NUMBERS):
            details = details.join(
                broadcast(pair_ids.select(id_col)), id_col, "left_semi"
            )
        pairs = SkewedKeys(pair_ids, [id_col]).join(pairs, details)
    return pairs.select("ask", "entry")


def _pair_by_similar_name(asks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find pairs whose core names are within ``MAX_EDITS`` edits. Names are deduplicated before the search."""
    core_cols = {side: (f"{side}_artist", f"{side}_title") for side in ("ask", "entry")}
    asks, entries = (
        df.select(f"{side}_no", f"{side}.core_artist", f"{side}.core_title").toDF(
            f"{side}_no", *core_cols[side]
        )
        for df, side in ((asks, "ask"), (entries, "entry"))
    )
    ask_names = asks.drop("ask_no").distinct()
    entry_names = entries.drop("entry_no").distinct()
    similar_names = materialize(
        edit_distance_join(
            ask_names, core_cols["ask"], entry_names, core_cols["entry"], MAX_EDITS
        ).distinct()
    )
    return skew_join(
        entries, skew_join(asks, similar_names, core_cols["ask"]), core_cols["entry"]
    ).select(*_PAIR_ID_COLUMNS)


def _pair_by_shared_word(asks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find pairs that match on one core name and share either side's rarest word in the other.

    This covers every name with words added or removed. Word frequency is counted among entries with the same core
    name, so words common to all of a composer's titles do not become blocking keys.
    """
    join_keys = ["field", "core", "word"]
    ask_words = materialize(_explode_words(asks, "ask"))
    entry_words = materialize(_explode_words(entries, "entry"))
    word_counts = materialize(
        entry_words.groupBy(*join_keys).agg(count("*").alias("uses"))
    )
    rarest_ask_words, rarest_entry_words = (
        min_row_per_key(
            skew_join(words, word_counts, join_keys),
            [f"{side}_no", "field", "core"],
            ["uses", "word"],
        )
        for words, side in ((ask_words, "ask"), (entry_words, "entry"))
    )
    candidate_dfs = skew_join(ask_words, rarest_entry_words, join_keys), skew_join(
        entry_words, rarest_ask_words, join_keys
    )
    return union_all(pairs.select(*_PAIR_ID_COLUMNS) for pairs in candidate_dfs)


def _pair_by_duration(asks: DataFrame, entries: DataFrame) -> DataFrame:
    """Find pairs that match on one core name and on duration, to the millisecond or rounded up or down to a second."""
    played_length = col("ask.duration")
    duration = col("entry.duration")
    duration_variants = array_distinct(
        array(duration, duration - duration % 1, duration - duration % 1 + 1)
    )
    keyed_entries = _explode_core_names(entries, "entry").withColumn(
        "seconds", explode(duration_variants)
    )
    millis = rint(col("seconds") * 1000)
    keyed_entries = materialize(
        keyed_entries.withColumn("millis", millis).drop("entry", "seconds")
    )
    keyed_asks = _explode_core_names(asks, "ask").withColumn(
        "millis", rint(played_length * 1000)
    )
    return skew_join(keyed_asks, keyed_entries, ["field", "core", "millis"]).select(
        *_PAIR_ID_COLUMNS
    )


def _sample_hard_negatives(asks: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each ``ask`` with one arbitrary song by the same artist and one with the same title, for training only."""
    sampled_id = min_by("entry_no", xxhash64("entry")).alias("entry_no")
    sampled_entries = (
        _explode_core_names(entries, "entry").groupBy("field", "core").agg(sampled_id)
    )
    return _join_pair_details(
        skew_join(
            _explode_core_names(asks, "ask"), sampled_entries, ["field", "core"]
        ).select(*_PAIR_ID_COLUMNS),
        asks,
        entries,
    )


def _build_catalog_examples(entries: DataFrame) -> DataFrame:
    """Build synthetic training examples by appending the last word of the artist name to each sampled song's title.

    Each modified song is labeled positive against its original and negative against its hard negatives.
    """
    sample = entries.orderBy(xxhash64("entry", lit("example"))).limit(CATALOG_EXAMPLES)
    augmented_title = concat_ws(
        " ", "entry.core_title", substring_index("entry.core_artist", " ", -1)
    )
    positives = materialize(
        sample.withColumn("ask", col("entry").withField("core_title", augmented_title))
    )
    negatives = _sample_hard_negatives(
        positives.select("ask", col("entry_no").alias("ask_no")), entries
    )
    negatives = negatives.filter(
        ~col("ask.core_title").startswith(col("entry.core_title"))
    )
    return _with_pair_features(
        union_all(
            [
                positives.withColumn("is_right", lit(True)),
                negatives.withColumn("is_right", lit(False)),
            ]
        )
    )


def _explode_words(df: DataFrame, side: str) -> DataFrame:
    other_name = when(col("field") == 0, col(f"{side}.core_title")).otherwise(
        col(f"{side}.core_artist")
    )
    return (
        _explode_core_names(df, side)
        .withColumn("word", explode(array_distinct(split(other_name, " "))))
        .drop(side)
    )


def _explode_core_names(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        "*",
        posexplode(array(f"{side}.core_artist", f"{side}.core_title")).alias(
            "field", "core"
        ),
    )


def _with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add core name similarity features, the duration ``fit``, and ``edits`` between the raw names as a tiebreaker."""
    ask_words, entry_words = (
        array_distinct(
            split(concat_ws(" ", f"{side}.core_artist", f"{side}.core_title"), " ")
        )
        for side in ("ask", "entry")
    )
    shared_word_count = size(array_intersect(ask_words, entry_words))
    features = {
        "artist_likeness": _edit_similarity("core_artist"),
        "title_likeness": _edit_similarity("core_title"),
        "word_overlap": shared_word_count / least(size(ask_words), size(entry_words)),
        "fit": _duration_fit("ask.duration", "entry.duration"),
        "edits": levenshtein("ask.artist", "entry.artist")
        + levenshtein("ask.song", "entry.song"),
    }
    return pairs.withColumns(features).withColumn(
        "weaker_likeness", least("artist_likeness", "title_likeness")
    )


def _edit_similarity(field: str) -> Column:
    ask_text = col(f"ask.{field}")
    entry_text = col(f"entry.{field}")
    max_length = greatest(F.length(ask_text), F.length(entry_text))
    return when(ask_text == entry_text, 1.0).otherwise(
        1 - levenshtein(ask_text, entry_text) / max_length
    )


def _duration_fit(played_length_col: str, duration_col: str) -> Column:
    difference = F.abs(col(played_length_col) - col(duration_col))
    return coalesce(
        *(
            when(difference <= tolerance, category)
            for category, tolerance in _DURATION_TOLERANCES.items()
        )
    )


def _duration_log_likelihood_ratio(
    matches: DataFrame, non_matches: DataFrame
) -> Column:
    """Return the log likelihood ratio of a row's ``fit``, based on its frequency among matches and non-matches."""
    smoothed_frequencies = [
        (count_if(col("fit") == category) + 1)
        / (count("fit") + len(_DURATION_TOLERANCES))
        for category in _DURATION_TOLERANCES
    ]
    match_probs, non_match_probs = (
        pairs.agg(*smoothed_frequencies).first() for pairs in (matches, non_matches)
    )
    log_ratios = {
        category: math.log(match_prob / non_match_prob)
        for category, match_prob, non_match_prob in zip(
            _DURATION_TOLERANCES, match_probs, non_match_probs
        )
    }
    # Clients that log whole seconds may be absent from the exact matches, so never penalize a close duration.
    log_ratios["close"] = max(log_ratios["close"], 0.0)
    return coalesce(
        *(
            when(col("fit") == category, log_ratio)
            for category, log_ratio in log_ratios.items()
        ),
        lit(0.0),
    )
