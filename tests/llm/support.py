"""Helpers for building and checking small test corpora. All texts defined here are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS",
    "It's we'll THEY'RE 1234567 3.14!!",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ straße",
    "no\xa0break \u2003em\u3000 wide\x85next\x1cfile \xa0 end ",
    "日本語のテキスト 🎵🎵 𝔘nicode e\u0301",
    "nul\x00byte <|endoftext|> <s> </s>  <|endoftext|>. ▁under",
    "a b c a b c a b c\na b c a b c a b c\r\n\n#*$%&|<>",
]

_FRAGMENTS = [
    *"ab Z\n\t.,'!1é日🎵\xa0\u2003\x85\x1c\x00|<",
    "  ",
    "'s",
    "'ll",
    "the ",
    "<|endoftext|>",
    "\r\n",
]
edge_case_text_strategy = st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map(
    "".join
)
hypothesis_settings = settings(
    max_examples=100,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def generate_text(
    seed, num_words, syllables=("ta", "ri", "mon", "el", "su", "ka", "din", "o")
):
    """Generate sentences of random synthetic words, 12 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_edge_case_rows(long_text_words=30_000):
    """Return (id, text) rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, long_text_words)]))
    return rows + [
        (50, generate_text(1, 60)),
        (50, generate_text(1, 60)),
        (50, generate_text(2, 70)),
        (None, generate_text(3, 80)),
        (None, None),
    ]


def documents_table(rows):
    """Build an Arrow table of documents from rows that start with (id, text)."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows, conflicting_columns=()):
    """Build a DataFrame of documents, adding a constant string column for each name in `conflicting_columns`."""
    return spark.createDataFrame(documents_table(rows)).withColumns(
        {name: lit("theirs") for name in conflicting_columns}
    )


def read_sample_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df, data_dir, table, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def reference_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
