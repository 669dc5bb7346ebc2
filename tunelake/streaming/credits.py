"""Stream-static join of incoming track snapshots to the artist table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunelake.operators.joins import lookup_join
from tunelake.plans.wide import fill_followers, flatten_credits, prefix_artist_columns
from tunelake.schemas import DATE, FLOAT, INTEGER, TEXT, TIMESTAMP, build_schema
from tunelake.sinks.lake import Lake
from tunelake.sinks.partitioned import BATCH_ID_COLUMN
from tunelake.streaming.feeds import Feed, start

ENRICHED_CREDITS = "enriched_credits"

_CREDITS_SCHEMA = build_schema(
    track_id=TEXT,
    snapshot_month=DATE,
    landed_at=TIMESTAMP,
    track_popularity=INTEGER,
    artist_id=TEXT,
    artist_name=TEXT,
    followers=FLOAT,
    artist_popularity=INTEGER,
)


def start_credit_enrichment(
    track_pulls: Feed, artists: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append one row per incoming credit and matching artist row to `enriched_credits`, partitioned by month.

    The job is stateless. Each micro-batch is joined independently, so hot keys are salted per batch.
    """
    credit_log = lake.batch_log(ENRICHED_CREDITS, _CREDITS_SCHEMA)
    artist_lookup = prefix_artist_columns(fill_followers(artists)).drop("genres")

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        credit_log.append(
            lookup_join(
                flatten_credits(batch_df),
                artist_lookup,
                ["artist_id"],
                spread_by="track_id",
            ),
            batch_id,
        )

    return start(
        track_pulls.stream().writeStream.foreachBatch(enrich_batch),
        lake,
        ENRICHED_CREDITS,
        interval,
    )


def enriched_credits(lake: Lake) -> DataFrame:
    """Read all rows appended by `start_credit_enrichment`."""
    return (
        lake.batch_log(ENRICHED_CREDITS, _CREDITS_SCHEMA).read().drop(BATCH_ID_COLUMN)
    )
