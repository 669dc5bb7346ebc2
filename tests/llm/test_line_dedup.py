"""Tests for line deduplication against hand-computed cases and reference implementations in Python and SQL."""

import math
import string

import pytest

from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tunelake.llm import queries, sql
from tunelake.llm.line_dedup import deduplicate_lines, keep_bitmaps


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    keyed_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    first_seen, result = {}, []
    for sort_key, doc_id, text in sorted(keyed_rows, key=lambda row: row[0]):
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_seen.setdefault(normalize(line), sort_key) == sort_key
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (2, "\tTen LETTER \r\nninechars\nÉtude in red\nits own line\nits own line\n"),
        (-1, "ten letter\nninechars\nten letter\nétude in red"),
        (3, "TEN letter\néTUDE IN RED"),
    ]
    expected = [
        (*rows[1], 4, 0),
        (2, "ninechars\nÉtude in red\nits own line\nits own line\n", 6, 1),
        (3, "", 2, 2),
    ]
    result_df = deduplicate_lines(documents(spark, rows), with_counts=True)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"line number {number}" for number in range(300)]
    rows = [(1, "\n".join([lines[0], lines[63], lines[257]])), (2, "\n".join(lines))]
    (bitmap,) = keep_bitmaps(documents(spark, rows)).collect()
    assert (bitmap.document, bitmap.keep) == (2, {0: 2**63 - 2, 4: ~2})


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows_and_skewed_line_frequency(spark):
    rows = make_edge_case_rows() + [
        (60, generate_text(0, 20_000)),
        (None, generate_text(1, 60)),
        (61, generate_text(2, 70)),
    ]
    rows += [
        (1000 + number, f"{generate_text(number + 5, 5)}\nAll rights reserved")
        for number in range(3000)
    ]
    conflicting_columns = [
        "document",
        "text_hash",
        "keep",
        "lines",
        "KEPT",
        "position",
        "_salt",
    ]
    result_df = deduplicate_lines(
        documents(spark, rows, [*conflicting_columns, "n_lines"]), with_counts=True
    )
    expected = [
        (*row, *["theirs"] * len(conflicting_columns))
        for row in reference_line_dedup(rows)
    ]
    assert_same_rows(
        result_df.select(
            "doc_id", "text", "n_lines", "n_dropped", *conflicting_columns
        ),
        expected,
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Sort" not in get_physical_plan(result_df)


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_dir),
        sample_dir,
        "documents",
        sql.DEDUPLICATED_LINES,
    )
