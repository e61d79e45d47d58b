"""Entity resolution: find artist ids that may refer to the same artist, based on shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from playmart.functions.events import all_not_null
from playmart.functions.text import normalize_text
from playmart.operators.components import find_connected_components
from playmart.operators.joins import skew_join
from playmart.scratch import materialize


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Return every artist id with its cluster's minimum id and size.

    Ids are linked transitively by names that match after normalizing case and spacing. Each id is linked only
    to the minimum id for each of its names, so a common name produces no more edges than it has ids.
    """
    names = catalog.filter(all_not_null("artist_id")).select(
        "artist_id", normalize_text("artist_name").alias("name")
    )
    names = materialize(names.distinct())
    non_empty_names = names.filter(col("name") != "")
    min_ids = non_empty_names.groupBy("name").agg(F.min("artist_id").alias("hub"))
    roots = find_connected_components(
        skew_join(non_empty_names, min_ids, ["name"]).drop("name")
    ).withColumnRenamed("node", "artist_id")
    ids = names.select("artist_id").distinct().join(roots, "artist_id", "left")
    members = ids.select("artist_id", coalesce("root", "artist_id").alias("cluster_id"))
    cluster_sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members_with_size = skew_join(
        members, cluster_sizes, ["cluster_id"], "left"
    ).fillna(1, ["cluster_size"])
    return members_with_size.select("artist_id", "cluster_id", "cluster_size")
