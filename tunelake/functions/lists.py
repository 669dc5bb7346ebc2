"""Parsing of stringified lists, such as `['a1', 'a2']`, which is how the catalog delivers ids, names and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
)

from tunelake.functions import ColumnOrName, as_column

# The characters that surround the ids in a list: single quote, square brackets and space.
LIST_SYNTAX_CHARS = "'[] "

_QUOTED_ITEM = r"""(?s)(['"])(.*?)\1"""
_ESCAPED_ITEM = r"""(?s)(['"])((?:[^'"\\]++|\\.|(?!\1)['"])*+)\1"""


def strip_list_syntax(text: ColumnOrName) -> Column:
    """Remove the list syntax from a list of ids. Don't use on names or genres, where spaces are significant."""
    stripped = as_column(text)
    for character in LIST_SYNTAX_CHARS:
        stripped = replace(stripped, lit(character))
    return stripped


def id_tokens(text: ColumnOrName) -> Column:
    """Split a list of ids into tokens. Empty and duplicate tokens are kept, so `[]` produces one empty token."""
    return split(strip_list_syntax(text), ",")


def listed_ids(text: ColumnOrName) -> Column:
    """Return the distinct non-empty ids of a list, in order of first occurrence."""
    return array_distinct(array_remove(id_tokens(text), ""))


def parse_sorted_ids(text: ColumnOrName) -> Column:
    """Return the distinct non-empty ids in sorted order, so that equal sets compare equal."""
    return sort_array(listed_ids(text))


def listed_genres(text: ColumnOrName) -> Column:
    """Return the distinct non-empty quoted items of a genre list, without normalizing them."""
    return array_distinct(
        array_remove(regexp_extract_all(text, lit(_QUOTED_ITEM), 2), "")
    )


def listed_names(text: ColumnOrName) -> Column:
    """Return every quoted item of a list of names. A backslash escapes the next character."""
    items = regexp_extract_all(text, lit(_ESCAPED_ITEM), 2)
    return transform(items, lambda item: regexp_replace(item, r"(?s)\\(.)", "$1"))


def first_item(items: ColumnOrName) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return get(items, 0)
