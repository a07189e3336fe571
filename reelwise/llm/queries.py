"""Queries that run each corpus operator on a data directory's full tables with standard settings.

Where a query can be expressed in SQL, a ``<NAME>_SQL`` constant holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.embedding_dedup import find_cosine_components
from reelwise.llm.jaccard_join import find_jaccard_clusters
from reelwise.llm.language_model import compute_backoff_scores
from reelwise.llm.mixing import mix_sources, make_cyclic_weights
from reelwise.llm.neighbours import TreeIndex
from reelwise.llm.packing import SEQUENCE_CAPACITY, build_packing_plan
from reelwise.llm.quality import score_quality
from reelwise.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from reelwise.llm.token_counts import count_tokens
from reelwise.llm.toxicity import fit_toxicity
from reelwise.sources.scratch import new_folder

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = make_cyclic_weights(5, 2, 1)
QUERY_SAMPLE_MODULUS = 20
N_NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken from each document, with source weights cycling through 5, 2 and 1."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per base rule, a digest of those findings, and all spans.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(docs, new_folder(spark, "ledger"), rules=rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


LANGUAGE_MODEL_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT *, lag(word) OVER in_text AS previous, lag(word, 2) OVER in_text AS earlier
    FROM positions WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY previous, word, doc_id) AS c2,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1 = 0 AS is_unknown,
        log10(CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
            WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
            WHEN c1 > 0 THEN c1 / c0
            ELSE 1 / (c0 + 1)
        END) + (least(place, 3) - sign(c1) - sign(c2) - sign(c3)) * log10(0.4) AS log10_score
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(log10_score) AS n_words, count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(log10_score), 0) AS log10_score, pow(10, -avg(log10_score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return find_jaccard_clusters(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_TEXTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingle_lists AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingles
    FROM texts WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_lists
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    min(other) AS class_id, min(other) = doc_id AS kept
FROM reached GROUP BY doc_id
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate vectors at a cosine threshold of 0.9."""
    return find_cosine_components(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th vector id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return TreeIndex(embeddings).search(queries, N_NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence capacity."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_CAPACITY)
