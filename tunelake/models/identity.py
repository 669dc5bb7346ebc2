"""Entity resolution for artists: determine which artist ids belong to the same performer.

The normalized name is only a blocking key. Ids with the same name are merged if they also share traits too rare to
be a coincidence, which separates duplicates from namesakes. Ids credited on the same track, in any role, are
different people and are never merged, even transitively.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tunelake.functions.names import performer_key
from tunelake.models.traits import artist_traits, is_lineup
from tunelake.operators.aggregates import max_row_per_key
from tunelake.operators.graph import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.plans.catalog import deduplicate_artists
from tunelake.plans.wide import fill_followers
from tunelake.quality.credits import count_credited_names
from tunelake.runtime.scratch import materialize, stores_result
from tunelake.runtime.session import run_concurrently

# Floating-point tolerance, so that rounding error doesn't push a sum just below its threshold.
_EPSILON = 1e-9


def _find_shared_names(profiles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return (`artist_id`, `name_key`) for names used by multiple ids, in the artist table or in track credits."""
    credited_names = (
        count_credited_names(tracks)
        .select("artist_id", "listed_name")
        .join(profiles, "artist_id", "semi")
    )
    names = (
        profiles.select("artist_id", col("artist_name").alias("name"))
        .union(credited_names)
        .dropna()
        .distinct()
    )
    name_keys = materialize(
        names.select("artist_id", performer_key("name").alias("name_key")).distinct()
    )
    shared_keys = (
        name_keys.filter(col("name_key") != "")
        .groupBy("name_key")
        .count()
        .filter(col("count") > 1)
    )
    return materialize(
        lookup_join(name_keys, shared_keys, ["name_key"], "semi", spread_by="artist_id")
    )


def _weight_traits(
    traits: DataFrame, shared_names: DataFrame, artist_count: int
) -> DataFrame:
    """Return the traits of ids in `shared_names` with an IDF `weight` from 0 (all artists have it) to 1 (only one).

    Line-up traits get zero weight, since sharing a line-up is evidence against being the same performer.
    """
    candidate_traits = lookup_join(
        traits,
        shared_names.select("artist_id").distinct(),
        ["artist_id"],
        "semi",
        spread_by="trait",
    )
    idf = 1 - log(float(artist_count + 1), count("*"))
    weights = traits.groupBy("trait").agg(greatest(idf, lit(0.0)).alias("weight"))
    weighted_traits = lookup_join(
        candidate_traits, weights, ["trait"], spread_by="artist_id"
    )
    return materialize(
        weighted_traits.withColumn(
            "weight", when(is_lineup(), 0.0).otherwise(col("weight"))
        )
    )


def _generate_candidate_pairs(
    shared_names: DataFrame,
    weighted_traits: DataFrame,
    min_evidence: float,
    min_overlap: float,
) -> DataFrame:
    """Generate the pairs of same-name ids that could match, with `src` having the lower total trait weight.

    Uses prefix filtering: a matching pair's rarest shared trait, together with all more common traits, must carry
    enough weight on both sides, so ids are joined only on their rare traits. Ids with identical names and traits are
    paired only with the lowest id among them, which represents the group.
    """
    weight = col("weight")
    cumulative_weight = col("tail")
    trait_hashes = [
        bit_xor(xxhash64(lit(half), "trait")).alias(half) for half in ("high", "low")
    ]
    summaries = weighted_traits.groupBy("artist_id").agg(
        F.round(F.sum(weight), 9).alias("total"), *trait_hashes
    )
    eligible = summaries.filter(col("total") >= min_evidence - _EPSILON)
    profiles = materialize(
        lookup_join(shared_names, eligible, ["artist_id"], spread_by="name_key")
    )
    dedup_keys = ["name_key", "high", "low"]
    representatives = materialize(
        profiles.groupBy(*dedup_keys).agg(
            F.min("artist_id").alias("dst"), F.min("total").alias("total")
        )
    )
    duplicate_pairs = lookup_join(
        profiles, representatives, dedup_keys, spread_by="artist_id"
    ).select(col("artist_id").alias("src"), "dst")

    # Each window partition has only one row per distinct trait weight of an id.
    running_total = F.sum("mass").over(Window.partitionBy("artist_id").orderBy(weight))
    weight_totals = (
        weighted_traits.groupBy("artist_id", weight)
        .agg(F.sum(weight).alias("mass"))
        .withColumn("tail", running_total)
    )
    prefix_weights = materialize(
        weight_totals.filter(cumulative_weight >= min_evidence - _EPSILON)
    )
    rare_traits = lookup_join(
        weighted_traits, prefix_weights, ["artist_id", "weight"], spread_by="trait"
    )
    prefix_index = lookup_join(
        rare_traits.withColumnRenamed("artist_id", "dst"),
        representatives,
        ["dst"],
        spread_by="trait",
    )
    prefix_index = materialize(
        prefix_index.select("name_key", "trait", "dst", "total", "tail")
    )

    probes = prefix_index.filter(
        cumulative_weight >= min_overlap * col("total") - _EPSILON
    )
    probes = probes.select(
        "name_key", "trait", col("dst").alias("src"), col("total").alias("own")
    )
    pairs = lookup_join(probes, prefix_index, ["name_key", "trait"], spread_by="src")
    is_src_smaller = (col("own") < col("total")) | (
        (col("own") == col("total")) & (col("src") < col("dst"))
    )
    return (
        pairs.filter(is_src_smaller)
        .select("src", "dst")
        .union(duplicate_pairs.filter(col("src") != col("dst")))
        .distinct()
    )


def _score_pairs(pairs: DataFrame, weighted_traits: DataFrame) -> DataFrame:
    """Compute each pair's shared trait weight (`evidence`) and its fraction of the smaller profile (`overlap`)."""
    src_traits = lookup_join(
        weighted_traits.withColumnRenamed("artist_id", "src"),
        pairs,
        ["src"],
        spread_by="trait",
    )
    dst_traits = weighted_traits.select(
        col("artist_id").alias("dst"), "trait", lit(True).alias("is_shared")
    )
    evidence = F.sum(when(col("is_shared"), col("weight")))
    return (
        lookup_join(src_traits, dst_traits, ["dst", "trait"], "left", spread_by="src")
        .groupBy("src", "dst")
        .agg(
            evidence.alias("evidence"),
            try_divide(evidence, F.sum("weight")).alias("overlap"),
            (count_if(col("is_shared") & is_lineup()) > 0).alias("are_partners"),
        )
    )


def _drop_collaborator_matches(matches: DataFrame, memberships: DataFrame) -> DataFrame:
    """Drop all matches of any id that would be transitively merged with another member of one of its line-ups."""
    members = memberships.select(col("artist_id").alias("node"), "trait")
    components = materialize(
        connected_components(members.select("node").distinct(), matches)
    )
    member_components = materialize(
        lookup_join(members, components, ["node"], spread_by="trait")
    )
    conflicts = (
        member_components.groupBy("component", "trait").count().filter(col("count") > 1)
    )
    collaborators = lookup_join(
        member_components, conflicts, ["component", "trait"], "semi", spread_by="node"
    )
    collaborators = materialize(collaborators.select("node").distinct())
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        matches = lookup_join(
            matches,
            collaborators.toDF(endpoint),
            [endpoint],
            "anti",
            spread_by=other_endpoint,
        )
    return matches


def _assign_performer_ids(profiles: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `performer_id` and `id_count` to the profiles, with one performer per connected component of matches."""
    components = connected_components(
        profiles.withColumnRenamed("artist_id", "node"), matches
    )
    performers = components.groupBy("component").agg(
        F.min(struct(-col("followers"), "node"))["node"].alias("performer_id"),
        count("*").alias("id_count"),
    )
    return lookup_join(
        components, performers, ["component"], spread_by="node"
    ).withColumnRenamed("node", "artist_id")


def _find_best_name_matches(scored_pairs: DataFrame) -> DataFrame:
    pairs = scored_pairs.select("src", "dst", "evidence")
    symmetric_pairs = pairs.union(pairs.select("dst", "src", "evidence")).toDF(
        "artist_id", "closest_id", "evidence"
    )
    return max_row_per_key(symmetric_pairs, ["artist_id"], ["evidence", "closest_id"])


@stores_result
def resolve_identities(
    artists: DataFrame,
    tracks: DataFrame,
    links: DataFrame,
    min_evidence: float = 2.0,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Return one row per artist id with its `performer_id`, the most followed of the performer's `id_count` ids.

    `verdict` is 'merged' for a performer with multiple ids, 'namesake' for an id that only shares a name, and 'unique'
    otherwise. For manual review, `closest_id` is the candidate with the highest `evidence`.
    Evidence is normalized so that a unique trait weighs 1, so `min_evidence` needs no tuning for catalog size.
    """
    profiles = materialize(
        fill_followers(deduplicate_artists(artists)).select(
            "artist_id", "artist_name", "followers"
        )
    )
    shared_names, traits = run_concurrently(
        artists.sparkSession,
        lambda: _find_shared_names(profiles, tracks),
        lambda: materialize(artist_traits(artists, tracks, links)),
    )
    weighted_traits = _weight_traits(traits, shared_names, profiles.count())
    candidates = materialize(
        _generate_candidate_pairs(
            shared_names, weighted_traits, min_evidence, min_overlap
        )
    )
    scored_pairs = materialize(_score_pairs(candidates, weighted_traits))
    is_match = (
        (col("evidence") >= min_evidence)
        & (col("overlap") >= min_overlap)
        & ~col("are_partners")
    )
    verdict = (
        when(col("id_count") > 1, "merged")
        .when(col("shares_name"), "namesake")
        .otherwise("unique")
    )
    return (
        _assign_performer_ids(
            profiles,
            _drop_collaborator_matches(
                scored_pairs.filter(is_match), weighted_traits.filter(is_lineup())
            ),
        )
        .join(
            shared_names.select("artist_id", lit(True).alias("shares_name")).distinct(),
            "artist_id",
            "left",
        )
        .join(_find_best_name_matches(scored_pairs), "artist_id", "left")
        .withColumn("verdict", verdict)
        .select(
            "artist_id",
            "artist_name",
            "performer_id",
            "id_count",
            "verdict",
            "closest_id",
            "evidence",
        )
    )
