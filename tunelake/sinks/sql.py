"""DuckDB reference queries for each sink's expected output, which the tests compare with Spark's results."""

from tunelake.plans.sql import WIDE_TABLE
from tunelake.schemas import FLOAT, INTEGER, TEXT, TRACKS, WIDE

_CSV_NULL_CONDITIONS = {TEXT: "{} = ''", FLOAT: "isnan({})", INTEGER: "{} IS NULL"}


def _csv_round_trip_sql(table, schema):
    select_list = ", ".join(
        f'CASE WHEN NOT {_CSV_NULL_CONDITIONS[field.dataType].format(field.name)} THEN {field.name} END AS "{field.name}"'
        for field in schema
    )
    return f"SELECT {select_list} FROM {table}"


LAKE_PUBLISH = "SELECT * FROM tracks"
EXTERNAL_PARQUET_TABLE = "SELECT * FROM tracks"
CLUSTERED_TABLE_REPLACE = "SELECT * FROM tracks"
TABLE_WRITE = "SELECT * FROM artists"
CSV_EXPORT = _csv_round_trip_sql("tracks", TRACKS)
EXTERNAL_CSV_TABLE = _csv_round_trip_sql(WIDE_TABLE, WIDE)
