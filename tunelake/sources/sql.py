"""DuckDB SQL fragments that parse CSV and related-artist files, used by the tests' reference queries."""

from tunelake.schemas import ARTISTS, FLOAT, INTEGER, TEXT, TRACKS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
INTEGER_PATTERN = "[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PATTERNS = {INTEGER: INTEGER_PATTERN, FLOAT: FLOAT_PATTERN}


def _validated_lines_sql(table, schema):
    has_bad_number = " OR ".join(
        f"NOT regexp_full_match(fields[{position}], '{_PATTERNS[field.dataType]}')"
        for position, field in enumerate(schema, start=1)
        if field.dataType != TEXT
    )
    return f"""(
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN NOT header_ok THEN 'skipped' WHEN line_text = '' THEN 'empty'
        WHEN NOT shaped THEN 'misshapen' WHEN {has_bad_number} THEN 'bad_number' ELSE 'good' END AS verdict
    FROM (
        SELECT *,
            bool_or(line_no = 1 AND line_text = '{",".join(schema.names)}') OVER (PARTITION BY file_id) AS header_ok,
            regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{{len(schema) - 1}}}') AS shaped,
            list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1), lambda field:
                nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
        FROM {table}))"""


def _valid_records_sql(lines_sql, schema):
    select_list = ", ".join(
        f'try_cast(fields[{position}] AS {field.dataType.simpleString()}) AS "{field.name}"'
        for position, field in enumerate(schema, start=1)
    )
    return f"(SELECT file_id, line_no, {select_list} FROM {lines_sql} WHERE verdict = 'good')"


TRACK_LINES = _validated_lines_sql("track_csv_lines", TRACKS)
ARTIST_LINES = _validated_lines_sql("artist_csv_lines", ARTISTS)
VALID_TRACK_RECORDS = _valid_records_sql(TRACK_LINES, TRACKS)
VALID_ARTIST_RECORDS = _valid_records_sql(ARTIST_LINES, ARTISTS)

RANKED_RELATED_ARTISTS = """(
SELECT * FROM (
    SELECT member.key AS artist_id, generate_subscripts(member.value::VARCHAR[], 1) AS rank,
        unnest(member.value::VARCHAR[]) AS related_artist_id
    FROM related_artist_files, json_each(CASE WHEN json_valid(json_text) THEN json_text ELSE '{}' END) AS member)
WHERE related_artist_id IS NOT NULL)"""
ARTIST_EDGES = f"""(
SELECT DISTINCT artist_id AS src, related_artist_id AS dst
FROM {RANKED_RELATED_ARTISTS} WHERE artist_id <> related_artist_id)"""
