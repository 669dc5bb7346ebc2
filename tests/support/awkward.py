"""A small synthetic catalog of edge cases: nulls, NaN, ties, duplicates, hot keys and malformed text."""

import random

from tests.support.build import (
    NAN,
    artist,
    make_csv_text,
    make_delivery_rows,
    make_json_file_rows,
    pull,
    track,
)
from tunelake.schemas import ARTISTS, AUDIO_FEATURES, TRACKS

TEXTS = [
    "",
    " ",
    "NULL",
    "NaN",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "#1",
    "Ünï 音楽 🎵",
    "￮",
]
MULTILINE_TEXTS = ["two\nlines", "two\r\nlines", "return\ronly", "\n"]

_ARTIST_IDS = [f"a{number:x}" for number in range(30)]
_TITLES = [
    "Rain",
    "rain",
    " RAIN  - Remastered ",
    "Rain - remastered - remastered",
    "Dust",
    " - Remastered",
    None,
]
_DATES = [
    "2023-01-31",
    "2022-11",
    "2023-02-30",
    "2022-13-01",
    "1999",
    "0000",
    "",
    "17/05/2009",
    "2023-1-5",
    "20",
    None,
]
_GENRES = [
    "[]",
    "['pop']",
    "['pop', 'pop', '']",
    "['Pop', \"rock 'n' roll\"]",
    "['a, b', 'pop', 'folk']",
    "['folk",
    None,
]
# The snapshot months deliberately include gaps and span more than a year.
_MONTHS = [
    "2022-11",
    "2022-12",
    "2023-01",
    "2023-02",
    "2023-04",
    "2023-05",
    "2023-06",
    "2023-11",
    "2023-12",
]
_DELAY_HOURS = [-5, 0, 1, 1, 71.99, 72, 73, 96, 719.99, 720, 2000]


def make_edge_case_catalog(seed=7):
    """Return rows for every input table except the archives, keyed by table name."""
    rng = random.Random(seed)

    def random_id_list():
        ids = rng.choices([*_ARTIST_IDS, "unknown", "A1"], k=rng.randint(1, 4))
        edge_cases = ["[]", "", None, '["a2"]', "a3, a4", "[ 'a5' , ]", "[,'a6']"]
        return rng.choice(["['a1']", str(ids), str(ids), rng.choice(edge_cases)])

    def random_popularity():
        return rng.choice(
            [
                None,
                -1,
                0,
                70,
                100,
                101,
                50,
                50,
                rng.randint(0, 100),
                rng.randint(0, 100),
            ]
        )

    def random_track(texts):
        audio_features = {
            name: rng.choice([None, NAN, 1.5, *[rng.randint(0, 64) / 64] * 9])
            for name in AUDIO_FEATURES
        }
        return track(
            rng.choice([None, "t1", *[f"t{rng.randint(0, 200):x}"] * 6]),
            random_id_list(),
            name=rng.choice([*_TITLES * 3, *texts]),
            popularity=random_popularity(),
            duration_ms=rng.choice([None, 0, *range(178_000, 190_000, 1000), 192_001]),
            artists=rng.choice(
                [
                    None,
                    "[]",
                    "['Aster']",
                    "[\"d'Or\", 'a\\\\b']",
                    "['it\\'s', '', 'x, y']",
                ]
            ),
            release_date=rng.choice(_DATES),
            key=rng.choice([None, 0, 11, 12]),
            **audio_features
            | {
                "liveness": 0.1,
                "loudness": rng.choice(
                    [None, NAN, -60.0, 0.5, -rng.randint(0, 80) / 8]
                ),
            },
        )

    def random_artist(texts):
        return artist(
            rng.choice([None, "a1", "lonely", *_ARTIST_IDS]),
            followers=rng.choice([None, NAN, 0.0, 5.0, float(rng.randint(0, 10**9))]),
            genres=rng.choice(_GENRES),
            name=rng.choice([None, "Aster", "d'Or", *texts]),
            popularity=random_popularity(),
        )

    def random_snapshots(ids, **column_generators):
        def random_snapshot():
            values = {name: generate() for name, generate in column_generators.items()}
            return pull(
                rng.choice(ids),
                rng.choice(_MONTHS),
                random_popularity(),
                rng.choice(_DELAY_HOURS),
                **values,
            )

        rows = [random_snapshot() for _ in range(900)]
        return rows + rows[:60]

    def make_csv_deliveries(schema, rows):
        header, *lines = make_csv_text(schema, rows).splitlines()
        malformed_lines = [
            "",
            lines[0] + ",",
            lines[1].rpartition(",")[0],
            lines[2] + "x",
            lines[3] + '"',
            ' "a"' + lines[4],
        ]
        return [
            *make_delivery_rows(1, header, *lines[:20], *malformed_lines),
            *make_delivery_rows(2, header, *lines[15:], header),
            *make_delivery_rows(3, ",".join(reversed(schema.names)), *lines[:3]),
            *make_delivery_rows(4, header),
            *make_delivery_rows(5, header, *lines[:3])[1:],
        ]

    def random_related_artists():
        candidate_ids = [None, "unknown", *_ARTIST_IDS[:12]]
        return {
            key: rng.choice([None, [], *[rng.choices(candidate_ids, k=9)] * 6])
            for key in rng.sample(_ARTIST_IDS, 14)
        }

    tracks = [random_track(TEXTS + MULTILINE_TEXTS) for _ in range(300)]
    artists = [random_artist(TEXTS + MULTILINE_TEXTS) for _ in range(50)]
    duplicated_document = random_related_artists()
    return {
        "tracks": tracks + tracks[:20],
        "artists": artists + artists[:5],
        "track_snapshots": random_snapshots(
            [None, *["t1"] * 20, *[f"t{number}" for number in range(60)]],
            id_artists=random_id_list,
        ),
        "artist_snapshots": random_snapshots(
            [None, *["a1"] * 15, *_ARTIST_IDS],
            followers=lambda: rng.choice([None, NAN, 0.0, 8.0, 20.0]),
        ),
        "track_csv_lines": make_csv_deliveries(
            TRACKS, [random_track(TEXTS) for _ in range(60)]
        ),
        "artist_csv_lines": make_csv_deliveries(
            ARTISTS, [*(random_artist(TEXTS) for _ in range(30)), artist("newcomer")]
        ),
        "related_artist_files": make_json_file_rows(
            duplicated_document,
            duplicated_document,
            random_related_artists(),
            '{"a1": ["a2"',
            "{}",
        ),
    }
