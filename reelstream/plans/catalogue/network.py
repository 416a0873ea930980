"""Graph analysis of the co-star network. Actors are identified by person id in the cast lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    count,
    explode,
)

from reelstream.operators.centrality import membership_centrality
from reelstream.operators.components import connected_components
from reelstream.operators.joins import salted_join
from reelstream.sources.tables import Tables, read_table


def costar_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign each actor to a connected component of the co-star graph.

    ``group_id`` is the component's smallest person id. Linking every actor to one cast member
    gives the same components as linking all pairs, with only one edge per appearance.
    """
    casts = _read_casts(spark, tables).withColumn("b", array_min("actors"))
    edges = casts.select(explode("actors").alias("a"), "b")
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    movie_counts = edges.groupBy(col("a").alias("node")).agg(
        count("*").alias("movie_count")
    )
    return (
        salted_join(components, component_stats, "component", salt_by="node")
        .join(movie_counts, "node")
        .select(col("node").alias("person_id"), "group_id", "group_size", "movie_count")
    )


def actor_influence(
    spark: SparkSession,
    tables: Tables,
    *,
    damping: float = 0.85,
    tolerance: float = 5e-7
) -> DataFrame:
    """Compute each actor's centrality, normalised to a mean of 1. Isolated actors score 1."""
    memberships = _read_casts(spark, tables).select(
        col("id").alias("group"), explode("actors").alias("member")
    )
    scores = membership_centrality(memberships, damping=damping, tolerance=tolerance)
    return scores.toDF("person_id", "movie_count", "score")


def _read_casts(spark: SparkSession, tables: Tables) -> DataFrame:
    actor_ids = array_distinct(array_compact("cast_members.id"))
    return read_table(spark, tables, "credits").select("id", actor_ids.alias("actors"))
