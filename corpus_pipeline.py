"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns, so extra columns pass through regardless of their names,
and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from ledgerlake.llm.columns import unique_column_name
from ledgerlake.llm.line_dedup import remove_boilerplate
from ledgerlake.llm.mixing import mix_to_targets
from ledgerlake.llm.near_dedup import drop_near_duplicates
from ledgerlake.llm.quality import fit_quality_model
from ledgerlake.llm.queries import (
    BALANCED_MIXTURE,
    DECISION_SCORE,
    packing_manifest,
    with_tokens_and_topic,
)
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.tables import ParquetFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are dropped. Scores depend only on the text, so duplicate rows are either
    all kept or all dropped.
    """
    tables = ParquetFolder(spark, sf_dir)
    model = fit_quality_model(tables.read("documents"), tables.read("labels"))
    score_col = unique_column_name(docs, "score")
    return (
        model.score(docs, score_col=score_col)
        .filter(col(score_col) >= DECISION_SCORE)
        .drop(score_col)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    ``n_chars`` is recomputed. A document with no lines removed is kept, even if its text is null.
    Duplicates count as one source, so mirrored texts are left for the next stage to deduplicate.
    """
    row_without_text = col("row").withField("text", lit(""))
    cleaned = remove_boilerplate(
        _wrap_rows(docs, "doc_id", "text", "source").withColumn("row", row_without_text)
    )
    remaining = cleaned.filter((col("n_lines_removed") == 0) | col("text").rlike(r"\S"))
    n_chars = length("text").cast("long")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return remaining.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def balance_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, favouring underrepresented sources, languages and topics.

    A null source or language is its own category, and identical rows are sampled together.
    """
    annotated = with_tokens_and_topic(
        _wrap_rows(docs, "doc_id", "text", "source", "lang")
    )
    strata = materialize(annotated.drop("text"), "strata")
    return mix_to_targets(strata, BALANCED_MIXTURE).filter("sampled").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 1024-token sequences; null text counts as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("mixing", balance_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared folder."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct that operators cannot overwrite."""
    return docs.select(struct("*").alias("row"), *columns)
