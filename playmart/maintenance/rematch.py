"""Rematch unmatched plays in the fact table against late-arriving catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.operators.joins import fits_broadcast, skew_join
from playmart.operators.layout import small_file_splits
from playmart.plans import star
from playmart.schemas import SONGPLAYS
from playmart.scratch import materialize
from playmart.warehouse import Warehouse, get_draft_table


def repair_unmatched(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Replace each unmatched play in the fact table with one row per matching catalog record, and return those rows.

    Repaired rows are returned with ``artist`` and ``song``, and stored in their original load with new surrogate keys.
    Previously matched plays keep their values and keys, even if the matched record had null ids. Finding unmatched
    plays scans two columns that are null for all other rows. The fact table is replaced atomically, and only if there
    are plays to repair, so it is safe to rerun after an interrupted or completed run.
    """
    fact = warehouse.read_numbered(SONGPLAYS)
    column_mapping = dict(zip(star.UNMATCHED_COLUMNS, SONG_KEY))
    unmatched = (
        fact.filter(all_not_null(*column_mapping))
        .withColumnsRenamed(column_mapping)
        .drop("song_id", "artist_id")
    )
    lookup = star.build_catalog_lookup(catalog, "song_id", "artist_id")
    lookup = materialize(
        skew_join(
            lookup,
            materialize(unmatched.select(*SONG_KEY).distinct()),
            SONG_KEY,
            "left_semi",
        )
    )
    matched_keys = materialize(lookup.select(*SONG_KEY).distinct())
    plays_to_repair = materialize(
        skew_join(unmatched, matched_keys, SONG_KEY, "left_semi")
    )
    repaired = star.join_catalog(plays_to_repair.drop(SONGPLAYS.key), lookup)
    if not plays_to_repair.isEmpty():
        with warehouse.drafting([SONGPLAYS]):
            _stage_unaffected_rows(warehouse, fact, matched_keys, plays_to_repair)
            warehouse.insert(get_draft_table(SONGPLAYS), repaired.drop(*SONG_KEY))
    return repaired


def _stage_unaffected_rows(
    warehouse: Warehouse,
    fact: DataFrame,
    matched_keys: DataFrame,
    plays_to_repair: DataFrame,
) -> None:
    """Copy all fact rows except ``plays_to_repair`` to the draft table.

    Avoids a shuffle when ``matched_keys`` is small enough to broadcast.
    """
    if fits_broadcast(matched_keys):
        unaffected = fact.join(
            broadcast(matched_keys.toDF(*star.UNMATCHED_COLUMNS)),
            list(star.UNMATCHED_COLUMNS),
            "left_anti",
        )
        with small_file_splits(warehouse.spark):
            warehouse.insert(
                warehouse.as_rewritten(get_draft_table(SONGPLAYS)), unaffected
            )
    else:
        warehouse.insert(
            get_draft_table(SONGPLAYS),
            fact.join(plays_to_repair, SONGPLAYS.key, "left_anti"),
        )
