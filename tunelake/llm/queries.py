"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tunelake.llm import byte_bpe
from tunelake.llm.corpus import read_corpus_table, resolve_tokenizer_path
from tunelake.llm.decision_list import DecisionList
from tunelake.llm.embedding_dedup import embedding_groups
from tunelake.llm.html_text import extract_main_text
from tunelake.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tunelake.llm.line_dedup import deduplicate_lines
from tunelake.llm.packing import pack_sequences, explode_segments
from tunelake.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from tunelake.llm.simhash import near_duplicate_groups
from tunelake.llm.token_counts import count_tokens
from tunelake.llm.token_shards import write_token_store
from tunelake.runtime.scratch import new_scratch_path

_TRAINING_TOKENIZER = "byte_bpe_50k.json"


def _is_held_out() -> Column:
    """Flag the third of the documents held out from language model training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~_is_held_out())
    )


def corpus_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents."""
    return learn_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def pack_training_segments(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its position, checksum and `tokens`."""
    segments_df = explode_segments(
        pack_sequences(documents, resolve_tokenizer_path(_TRAINING_TOKENIZER), end_id=1)
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed checks and learned quality rules."""
    evaluated_df = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_quality_rules(spark, data_dir),
    )
    return evaluated_df.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "broken_rule"
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the multilingual byte-level BPE, and hash the token ids and decoded bytes."""
    vocabulary = byte_bpe.RankedVocabulary.read(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", byte_bpe.encode_and_decode("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts after deduplication, with a digest of the remaining text."""
    deduplicated_df = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), with_counts=True
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches within its label (cosine similarity >= 0.98) and its duplicate group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a compressed token store, and read back each document's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    store = write_token_store(
        documents, path, resolve_tokenizer_path(_TRAINING_TOKENIZER), end_id=2
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document segment in the cost-balanced training sequences."""
    return pack_training_segments(read_corpus_table(spark, data_dir, "documents")).drop(
        "tokens"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = corpus_language_model(spark, data_dir)
    return identify_language(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )
