"""Data quality rules applied to track rows before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    size,
    when,
)

from tunelake.functions.dates import is_release_date
from tunelake.functions.lists import listed_ids
from tunelake.operators.reshape import with_column_evaluated_once
from tunelake.runtime.session import run_concurrently
from tunelake.schemas import UNIT_FEATURES
from tunelake.sinks.lake import Lake

# Documented inclusive bounds of the track columns; None means unbounded.
VALUE_RANGES = {
    "popularity": (0, 100),
    "duration_ms": (1, None),
    "loudness": (-60, 0),
    "key": (0, 11),
    **dict.fromkeys(("explicit", "mode", *UNIT_FEATURES), (0, 1)),
}


def _is_out_of_range(name: str, lower: int, upper: int | None) -> Column:
    # Spark orders NaN above every number, so NaN violates any upper bound.
    return col(name) < lower if upper is None else ~col(name).between(lower, upper)


def broken_rules() -> Column:
    """Return an array of the rule names a track row violates. Null values pass the range and date checks."""
    rules = {
        "id_missing": coalesce("id", lit("")) == "",
        "name_missing": coalesce("name", lit("")) == "",
        "no_artist": coalesce(array_size(listed_ids("id_artists")), lit(0)) == 0,
        "release_date_invalid": col("release_date").isNotNull()
        & ~is_release_date("release_date"),
        **{
            f"{name}_range": _is_out_of_range(name, *bounds)
            for name, bounds in VALUE_RANGES.items()
        },
    }
    return array_remove(
        array(
            *[when(violated, rule).otherwise("") for rule, violated in rules.items()]
        ),
        "",
    )


def validate_tracks(
    tracks: DataFrame, lake: Lake, name: str = "valid_tracks"
) -> DataFrame:
    """Publish valid rows unchanged to `name`, and invalid rows with their `broken_rules` to `<name>_quarantine`.

    Returns one (`track_id`, `rule`) row per rule violation.
    """
    validated = with_column_evaluated_once(tracks, "broken_rules", broken_rules())
    is_valid = size("broken_rules") == 0
    _, quarantined = run_concurrently(
        lake.spark,
        lambda: lake.dataset(name).publish(
            validated.filter(is_valid).drop("broken_rules")
        ),
        lambda: lake.dataset(f"{name}_quarantine").publish(validated.filter(~is_valid)),
    )
    return quarantined.select(
        col("id").alias("track_id"), explode("broken_rules").alias("rule")
    )
