"""Normalization of track titles and artist names, so that spelling variants compare equal."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim

from tunelake.functions import ColumnOrName
from tunelake.schemas import TEXT

# Stopwords that may be added to or dropped from an artist's name in credits.
_NAME_STOPWORDS_PATTERN = (
    r"\A\s*the\s+|\sand\s|\s(?:band|duo|ensemble|orchestra|quartet|quintet|trio)\s*\z"
)


def recording_title(name: ColumnOrName) -> Column:
    """Normalize a track name: lowercase it, collapse and trim spaces, and remove a trailing ' - remastered'."""
    normalized = trim(regexp_replace(lower(name), " {2,}", " "))
    return regexp_replace(normalized, r" - remastered\z", "")


@pandas_udf(TEXT)
def _casefold_and_decompose(names: pd.Series) -> pd.Series:
    """Casefold and apply NFKD to separate accents from letters; Spark has no built-in Unicode normalization."""
    return names.str.casefold().str.normalize("NFKD")


def performer_key(name: ColumnOrName) -> Column:
    """Build an artist match key that ignores case, accents, spacing, punctuation and stopwords like 'The' or 'Trio'."""
    without_stopwords = regexp_replace(
        _casefold_and_decompose(name), _NAME_STOPWORDS_PATTERN, ""
    )
    return regexp_replace(
        without_stopwords, r"\p{InCombiningDiacriticalMarks}|[^\p{L}\p{M}\p{N}]", ""
    )
