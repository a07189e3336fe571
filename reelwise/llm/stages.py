"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, and returns
a DataFrame. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.jaccard_join import find_jaccard_clusters, text_digest
from reelwise.llm.mixing import mix_sources
from reelwise.llm.packing import build_packing_plan
from reelwise.llm.quality import score_quality
from reelwise.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from reelwise.llm.secret_scan import redact_secrets
from reelwise.llm.texts import materialize_distinct_ids, word_count
from reelwise.operators.joins import skew_aware_join
from reelwise.sources.scratch import materialize, new_folder, eager_shuffle_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``data_dir``."""
    scores = score_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return _drop_rejected(_wrap_rows_in_struct(docs), scores)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    For duplicate ids, keep the row whose text was used in the comparison.
    """
    digest = text_digest(F.col("row.text"))
    rows = _deduplicate_by_id(docs, digest.isNull(), digest)
    return _drop_rejected(rows, find_jaccard_clusters(docs, count_links=False))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in all documents and recompute ``n_chars`` if present."""
    masked = redact_secrets(docs, new_folder(spark, "ledger"))
    n_chars = F.length("text").cast("bigint")
    return (
        masked.withColumn("n_chars", n_chars) if "n_chars" in docs.columns else masked
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero to three times.

    Texts are never truncated: the one partial copy that completes a source's target is included if
    at least half of it was selected. For duplicate ids, keep the largest row, which is the one the
    mix was computed from.
    """
    mix = mix_sources(docs, SOURCE_WEIGHTS).documents
    repeat_counts = mix.select(
        "doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("times")
    )
    order_by = word_count("row.text"), F.col("row.source").cast("string")
    rows = _deduplicate_by_id(docs, *order_by, choose=F.max_by)
    return rows.join(repeat_counts, "doc_id").select(
        F.inline(F.array_repeat("row", F.col("times")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every segment of every row to a position in a training sequence."""
    return build_packing_plan(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` in order on the documents in ``data_dir``, materializing each output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in stages:
            docs = materialize(stage(spark, docs, data_dir))
    return docs


def _drop_rejected(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    rejected_ids = materialize_distinct_ids(decisions.filter(~F.col("kept")))
    return skew_aware_join(rows, rejected_ids, "doc_id", "left_anti").select("row.*")


def _deduplicate_by_id(
    docs: DataFrame, *order_by: Column, choose: Callable = F.min_by
) -> DataFrame:
    """Keep the min or max row per id according to ``order_by``, breaking ties by text hash.

    Returns rows in the `_wrap_rows_in_struct` format. Only rows with duplicate ids are ranked and
    shuffled.
    """
    rows = _wrap_rows_in_struct(docs)
    duplicate_ids = materialize_distinct_ids(
        rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return rows
    unique_rows, duplicate_rows = (
        skew_aware_join(rows, duplicate_ids, "doc_id", how)
        for how in ("left_anti", "left_semi")
    )
    ranked = duplicate_rows.withColumn(
        "rank", F.struct(*order_by, F.xxhash64("row.text"))
    )
    return unique_rows.union(
        ranked.groupBy("doc_id").agg(choose("row", "rank").alias("row"))
    )


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns, to avoid name collisions in joins."""
    return docs.dropna(subset="doc_id").select("doc_id", F.struct("*").alias("row"))
