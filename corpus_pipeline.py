"""Turn raw documents into packed training sequences: language and quality filtering, deduplication, and packing.

Each stage is a function of `(spark, docs, sf_dir)`. `docs` is the previous stage's output, and `sf_dir` is the corpus
directory, whose `documents` and `labels` tables are used to train the two filters. All stages except the last preserve
the columns of `docs`, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tunelake.llm.corpus import read_corpus_table
from tunelake.llm.language_id import filter_by_language
from tunelake.llm.line_dedup import deduplicate_lines
from tunelake.llm.quality_rules import drop_low_quality_documents
from tunelake.llm.queries import (
    corpus_language_model,
    corpus_quality_rules,
    pack_training_segments,
)
from tunelake.llm.simhash import HammingSearch, drop_near_duplicates
from tunelake.runtime.scratch import IterationState, stores_result
from tunelake.runtime.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or score below 0.5 for every language."""
    return filter_by_language(docs, corpus_language_model(spark, sf_dir), min_score=0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive, or that fail a learned quality rule."""
    return drop_low_quality_documents(docs, corpus_quality_rules(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and update `n_chars`. Documents left empty are retained."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(
        docs, shingle_words=3, search=HammingSearch(max_distance=3)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each segment with its IDs. Null text is treated as empty."""
    return pack_training_segments(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    state = IterationState(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
