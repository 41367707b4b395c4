"""Entry points that run each corpus operator on a full ``NAME.parquet`` table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, sha2

from ledgerlake.llm.digest_index import DigestIndex
from ledgerlake.llm.embedding_dedup import cluster_embeddings
from ledgerlake.llm.html_extraction import extract_main_text
from ledgerlake.llm.line_dedup import remove_boilerplate
from ledgerlake.llm.mixing import (
    MixtureTarget,
    lexical_topic,
    mix_to_targets,
    word_count,
)
from ledgerlake.llm.near_dedup import cluster_near_duplicates
from ledgerlake.llm.packing import pack_documents, explode_pieces
from ledgerlake.llm.quality import fit_quality_model
from ledgerlake.llm.substring_dedup import remove_duplicate_substrings
from ledgerlake.llm.toxicity import estimate_class_prior, fit_toxicity_model
from ledgerlake.sources.scratch import materialize, create_scratch_folder
from ledgerlake.sources.tables import ParquetFolder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Scores at or above this threshold are classified as positive.
DECISION_SCORE = 0.7

# Downweight large sources, languages and topics without making the distribution uniform.
BALANCED_MIXTURE = {
    name: MixtureTarget(temperature=0.7) for name in ("source", "lang", "topic")
}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for a balanced mixture."""
    docs = with_tokens_and_topic(_read_documents(spark, folder))
    strata = docs.select("doc_id", *BALANCED_MIXTURE, "n_tokens")
    return mix_to_targets(materialize(strata, "strata"), BALANCED_MIXTURE)


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return packing_manifest(_read_documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 20+ words; return word counts and a digest of the remaining text."""
    cleaned = remove_duplicate_substrings(_read_documents(spark, folder))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the documents from training.

    Non-toxic labels are used only to count distinct texts for the class prior.
    """
    is_held_out = _in_fold(1, folds=3)
    docs = _read_documents(spark, folder)
    labels = _read_labels(spark, folder).filter(~is_held_out)
    train_docs = docs.filter(~is_held_out)
    prior = estimate_class_prior(train_docs, labels)
    model = fit_toxicity_model(train_docs, labels.filter(col("toxic") == 1), prior)
    return _select_predictions(model.score(docs), is_held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    is_held_out = _in_fold(2, folds=4)
    docs = _read_documents(spark, folder)
    model = fit_quality_model(docs, _read_labels(spark, folder).filter(~is_held_out))
    return _select_predictions(model.score(docs), is_held_out)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(_read_documents(spark, folder))
    n_chars = length("text").cast("long").alias("n_chars")
    return cleaned.select(
        "doc_id", "text", "lang", "source", n_chars, "n_lines_removed"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Add the corpus to a new digest index and return each document's deduplication result."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    return index.add(_read_documents(spark, folder)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    clustered = cluster_near_duplicates(_read_documents(spark, folder))
    return clustered.select("doc_id", "class_id", "class_size", "kept")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count and connected component at cosine similarity >= 0.95."""
    clustered = cluster_embeddings(ParquetFolder(spark, folder).read("embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each HTML page as plain text."""
    pages = extract_main_text(ParquetFolder(spark, folder).read("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def with_tokens_and_topic(docs: DataFrame) -> DataFrame:
    """Add the ``n_tokens`` and ``topic`` columns, which mixing requires and the corpus lacks."""
    return docs.withColumns(
        {"n_tokens": word_count("text"), "topic": lexical_topic("text")}
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece, with a checksum in place of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return explode_pieces(pack_documents(docs, tokenizer_path)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetFolder(spark, folder).read("documents")


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetFolder(spark, folder).read("labels")


def _in_fold(fold: int, folds: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
