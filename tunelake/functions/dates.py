"""Date expressions for release dates, which arrive as strings of varying precision, and for monthly snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, datediff, regexp_extract

from tunelake.functions import ColumnOrName, as_column

_YEAR_PATTERN = r"\A(?!0000)[0-9]{4}"


def release_year(text: ColumnOrName) -> Column:
    """Extract the leading year of a release date, or null. The rest of the string isn't validated."""
    return regexp_extract(text, _YEAR_PATTERN, 0).try_cast("long")


def release_month(text: ColumnOrName) -> Column:
    """Return the first day of a release date's month, or null for a year-only date."""
    return regexp_extract(text, _YEAR_PATTERN + "-[0-9]{2}", 0).try_cast("date")


def is_release_date(text: ColumnOrName) -> Column:
    """Check that a string is a valid date in yyyy, yyyy-MM or yyyy-MM-dd format."""
    value = as_column(text)
    return (
        value.rlike(_YEAR_PATTERN + r"(-[0-9]{2}){0,2}\z")
        & value.try_cast("date").isNotNull()
    )


def decade(year: ColumnOrName) -> Column:
    """Return the first year of the decade."""
    return as_column(year) - as_column(year) % 10


def month_index(date: ColumnOrName) -> Column:
    """Convert a date to a sequential month number, so that consecutive calendar months differ by 1."""
    return (F.year(date) * 12 + F.month(date)).cast("long")


def arrival_delay_days(
    month: ColumnOrName = "snapshot_month", landed_at: ColumnOrName = "landed_at"
) -> Column:
    """Return the number of whole days from the end of the snapshot month to a row's arrival."""
    return datediff(as_column(landed_at).cast("date"), add_months(month, 1)).cast(
        "long"
    )
