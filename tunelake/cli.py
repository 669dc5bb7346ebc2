"""Load a music catalog into a lake, keep it up to date and report on it."""

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelake import registry
from tunelake.jobs import (
    connectors,
    deliveries,
    export_history,
    exports,
    history,
    ingest,
    merges,
    publish,
    scoring,
)
from tunelake.jobs.ingest import TableNames
from tunelake.quality.validation import validate_tracks
from tunelake.runtime.scratch import scratch_scope
from tunelake.runtime.session import build_session
from tunelake.schemas import TRACKS
from tunelake.sinks.lake import Lake
from tunelake.sources.archives import read_zip_files
from tunelake.sources.csv_files import read_csv, read_csv_lines
from tunelake.sources.related import read_json_files
from tunelake.sources.tables import read_table, read_tables
from tunelake.streaming import archives, credits, pairing, popularity, totals
from tunelake.streaming.feeds import Feed

Options = argparse.Namespace

# Stream name -> (start function, streaming sources, static tables), with the inputs in argument order.
STREAMS = {
    "archives": (archives.start_archive_ingest, ["catalog_archives"], []),
    "latest-popularity": (popularity.start_latest_popularity, ["track_snapshots"], []),
    "rising-artists": (popularity.start_rising_artists, ["artist_snapshots"], []),
    "monthly-totals": (totals.start_monthly_totals, ["track_snapshots"], []),
    "credits": (credits.start_credit_enrichment, ["track_snapshots"], ["artists"]),
    "pull-pairs": (
        pairing.start_pull_pairing,
        ["track_snapshots", "artist_snapshots"],
        [],
    ),
}


def _parse_month(text: str) -> datetime.date:
    try:
        return datetime.date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month written as yyyy-MM"
        ) from None


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a setting written as key=value"
        )
    return key, value


def _parse_store(text: str) -> connectors.DataStore:
    try:
        return connectors.DataStore(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"not the JSON of a store: {error}") from None


_OPTIONS = {
    "--conf": {
        "type": _parse_conf,
        "action": "append",
        "default": [],
        "help": "a Spark setting as key=value",
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, such as a lake's data folder",
    },
    "--files": {
        "action": "store_true",
        "help": "--data holds the ZIP, CSV or JSON files themselves",
    },
    "--month": {"required": True, "type": _parse_month, "help": "as yyyy-MM"},
    "--months": {
        "required": True,
        "type": _parse_month,
        "nargs": "+",
        "help": "as yyyy-MM",
    },
    "--max-rejected": {
        "type": int,
        "help": "fail, keeping the tables, if more archives than this are rejected",
    },
    "--interval": {
        "help": "keep running and poll this often, e.g. '5 minutes'; by default, stop once caught up"
    },
    "--tracks": {"required": True, "help": "folder of track CSV files"},
    "--artists": {"required": True, "help": "folder of artist CSV files"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks; files then aren't split",
    },
    "--rows": {"type": int, "default": 60, "help": "default: %(default)s"},
    "queries": {
        "nargs": "+",
        "choices": registry.get_all_queries(),
        "metavar": "query",
        "help": "as shown by 'list'",
    },
    "table": {"help": "the table's name within the lake"},
    "stream": {"choices": STREAMS},
}


def _get_table_names(options: Options) -> TableNames:
    return TableNames(
        *(
            getattr(options, f"{field.name}_table")
            for field in dataclasses.fields(TableNames)
        )
    )


def _read_month_archives(lake: Lake, options: Options) -> DataFrame:
    if options.files:
        return read_zip_files(lake.spark, options.data, options.month)
    archives_df = read_table(lake.spark, options.data, "catalog_archives")
    return archives_df.filter(archives_df["snapshot_month"] == options.month)


def _lines(lake: Lake, options: Options, table: str) -> DataFrame:
    return (
        read_csv_lines(lake.spark, options.data)
        if options.files
        else read_table(lake.spark, options.data, table)
    )


def _read_snapshots(lake: Lake, options: Options) -> list[DataFrame]:
    return read_tables(lake.spark, options.data, "track_snapshots", "artist_snapshots")


def _refresh(lake: Lake, options: Options) -> None:
    """Overwrite the raw tables and the wide table from one month's archives, and add the month to the history tables."""
    archives_df = _read_month_archives(lake, options)
    export_history.refresh_with_history(
        archives_df,
        [options.month],
        lake,
        _get_table_names(options),
        options.max_rejected,
    )


def _ingest(lake: Lake, options: Options) -> None:
    """Overwrite the lake data and the raw tables from one month's archives."""
    ingest.ingest_month(
        _read_month_archives(lake, options),
        options.month,
        lake,
        _get_table_names(options),
        options.max_rejected,
    )


def _ingest_csv(lake: Lake, options: Options) -> None:
    """Overwrite the lake data and the raw tables from the track and artist CSV folders."""
    deliveries.ingest_csv_folders(
        options.tracks, options.artists, lake, _get_table_names(options)
    )


def _merge_csv(lake: Lake, options: Options) -> None:
    """Upsert new and changed records from the track and artist CSV folders into the raw tables and the wide table."""
    line_dfs = (
        read_csv_lines(lake.spark, folder)
        for folder in (options.tracks, options.artists)
    )
    merges.merge_deliveries(*line_dfs, lake, _get_table_names(options))


def _import_csv(lake: Lake, options: Options) -> None:
    """Overwrite a table from any CSV files that have a header, inferring the schema."""
    lake.table(options.table).replace(
        read_csv(lake.spark, options.data, multiline=options.multiline)
    )


def _extract(lake: Lake, options: Options) -> None:
    """Extract the members of one month's archives into the lake, byte for byte."""
    ingest.extract_archives(_read_month_archives(lake, options), lake)


def _extract_related(lake: Lake, options: Options) -> None:
    """Extract the recommendation files from one month's archives into the lake."""
    ingest.extract_recommendations(_read_month_archives(lake, options), lake)


def _publish(lake: Lake, options: Options) -> None:
    """Export the wide table as CSV, and publish it from that export."""
    publish.publish_via_csv(lake, _get_table_names(options))


def _publish_dashboard(lake: Lake, options: Options) -> None:
    """Overwrite the dashboard's tile table."""
    exports.refresh_dashboard(lake, options.wide_table)


def _export_charts(lake: Lake, options: Options) -> None:
    """Export the top 1,000 tracks as one CSV file, and the full chart as sorted Parquet files."""
    exports.export_top_tracks(lake.scan(options.tracks_table), lake)
    exports.publish_track_chart(lake.scan(options.tracks_table), lake)


def _validate(lake: Lake, options: Options) -> None:
    """Split the track table into valid and invalid rows."""
    validate_tracks(lake.scan(options.tracks_table), lake).groupBy("rule").count().show(
        truncate=False
    )


def _load_track_lines(lake: Lake, options: Options) -> None:
    """Publish the valid lines of the track CSV deliveries as a table."""
    deliveries.load_csv_lines(
        _lines(lake, options, "track_csv_lines"), TRACKS, lake, "delivered_tracks"
    )


def _load_related(lake: Lake, options: Options) -> None:
    """Overwrite the table of ranked artist recommendations."""
    if options.files:
        files_df = read_json_files(lake.spark, options.data)
    else:
        files_df = read_table(lake.spark, options.data, "related_artist_files")
    deliveries.load_related_artists(files_df, lake)


def _upsert_artists(lake: Lake, options: Options) -> None:
    """Upsert the artist CSV deliveries into the artist table."""
    merges.upsert_artists(
        _lines(lake, options, "artist_csv_lines"), lake, options.artists_table
    )


def _merge_snapshots(lake: Lake, options: Options) -> None:
    """Update the wide table's popularity and followers from the monthly snapshots."""
    merges.merge_pulls(*_read_snapshots(lake, options), lake, options.wide_table)


def _load_history(lake: Lake, options: Options) -> None:
    """Load or reload months of the popularity history."""
    history.load_history(*_read_snapshots(lake, options), options.months, lake)


def _merge_versions(lake: Lake, options: Options) -> None:
    """Merge artist snapshots into the table of popularity versions."""
    history.merge_artist_versions(
        read_table(lake.spark, options.data, "artist_snapshots"), lake
    )


def _train(lake: Lake, options: Options) -> None:
    """Train and save the popularity and hit models on the raw tables, and show their held-out accuracy."""
    scoring.train_models(
        lake.scan(options.tracks_table), lake.scan(options.artists_table), lake
    ).show()


def _score(lake: Lake, options: Options) -> None:
    """Score the track table with the saved models."""
    scoring.score_tracks(
        lake.scan(options.tracks_table), lake.scan(options.artists_table), lake
    )


def _run_reports(lake: Lake, options: Options) -> None:
    """Run built-in queries and write each result to the table report_<query>."""
    queries = registry.get_all_queries()
    for name in options.queries:
        lake.table(f"report_{name}").replace(queries[name](lake.spark, options.data))


def _show(lake: Lake, options: Options) -> None:
    """Show the first rows of one of the lake's tables or Parquet datasets."""
    lake.scan(options.table).show(options.rows, truncate=40)


def _start_stream(lake: Lake, options: Options) -> None:
    """Start or resume a streaming job."""
    start_fn, feed_names, table_names = STREAMS[options.stream]
    feeds = [Feed.of_table(lake.spark, options.data, name) for name in feed_names]
    start_fn(
        *feeds,
        *read_tables(lake.spark, options.data, *table_names),
        lake,
        options.interval,
    ).awaitTermination()


JOBS = {
    "refresh": (_refresh, ["--data", "--files", "--month", "--max-rejected"]),
    "ingest": (_ingest, ["--data", "--files", "--month", "--max-rejected"]),
    "ingest-csv": (_ingest_csv, ["--tracks", "--artists"]),
    "merge-csv": (_merge_csv, ["--tracks", "--artists"]),
    "import-csv": (_import_csv, ["table", "--data", "--multiline"]),
    "extract": (_extract, ["--data", "--files", "--month"]),
    "extract-related": (_extract_related, ["--data", "--files", "--month"]),
    "publish": (_publish, []),
    "dashboard": (_publish_dashboard, []),
    "charts": (_export_charts, []),
    "validate": (_validate, []),
    "load-track-lines": (_load_track_lines, ["--data", "--files"]),
    "load-related": (_load_related, ["--data", "--files"]),
    "upsert-artists": (_upsert_artists, ["--data", "--files"]),
    "merge-pulls": (_merge_snapshots, ["--data"]),
    "history": (_load_history, ["--data", "--months"]),
    "versions": (_merge_versions, ["--data"]),
    "train": (_train, []),
    "score": (_score, []),
    "report": (_run_reports, ["queries", "--data"]),
    "show": (_show, ["table", "--rows"]),
    "stream": (_start_stream, ["stream", "--data", "--interval"]),
}


def _create_session(options: Options) -> SparkSession:
    return build_session(f"tunelake {options.command}", dict(options.conf))


@scratch_scope()
def _run_job(options: Options) -> None:
    job, _ = JOBS[options.command]
    job(Lake(_create_session(options), options.lake, options.database), options)


def _transform(options: Options) -> None:
    """Build the wide table, reading from and writing to any format that has a Spark data source."""
    connectors.transform_between_stores(
        _create_session(options),
        options.tracks,
        options.artists,
        options.target,
        options.mode,
    )


def _run_query(options: Options) -> None:
    result_df = registry.get_all_queries()[options.name](
        _create_session(options), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: Options) -> None:
    for package in registry.PACKAGES:
        print(package)
        for name, query in registry.get_package_queries(package).items():
            print(f"  {name:<28} {registry.summary(query)}")


def _describe_query(options: Options) -> None:
    print(inspect.getdoc(registry.get_all_queries()[options.name]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, option_names) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*option_names, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--lake",
            required=True,
            help="the lake's folder, on storage that all executors share",
        )
        subparser.add_argument(
            "--database",
            default="default",
            help="the catalog database of the lake's tables",
        )
        for field in dataclasses.fields(TableNames):
            flag = f"--{field.name.replace('_', '-')}-table"
            subparser.add_argument(
                flag, default=field.default, help="default: %(default)s"
            )
        subparser.set_defaults(run=_run_job)

    transform_parser = subparsers.add_parser(
        "transform", help=_transform.__doc__, description=_transform.__doc__
    )
    for store_flag in ("--tracks", "--artists", "--target"):
        transform_parser.add_argument(
            store_flag,
            required=True,
            type=_parse_store,
            help="JSON with format, location or table, options",
        )
    transform_parser.add_argument(
        "--mode",
        choices=connectors.SAVE_MODES,
        default="error",
        help="if the target exists",
    )
    transform_parser.add_argument("--conf", **_OPTIONS["--conf"])
    transform_parser.set_defaults(run=_transform)

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    describe_parser = subparsers.add_parser(
        "describe", help="Explain what a ready-made query returns."
    )
    describe_parser.set_defaults(run=_describe_query)
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    for subparser in (describe_parser, query_parser):
        subparser.add_argument(
            "name",
            choices=registry.get_all_queries(),
            metavar="name",
            help="as shown by 'list'",
        )
    for option in ("--data", "--conf"):
        query_parser.add_argument(option, **_OPTIONS[option])
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default, show its first rows",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    options.run(options)
