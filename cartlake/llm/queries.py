"""Queries that run each operator on the corpus tables with production parameters.

Every query takes a Spark session and the directory containing the tables. Each `_SQL` constant is
the DuckDB equivalent of the function above it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from cartlake.llm.decontamination import find_contamination
from cartlake.llm.language_id import identify_languages, fit_language_profiles
from cartlake.llm.language_model import score_documents
from cartlake.llm.mixing import assign_cyclic_weights, plan_mix
from cartlake.llm.near_duplicates import jaccard_join
from cartlake.llm.substrings import remove_repeated_passages
from cartlake.llm.tables import read_table
from cartlake.llm.token_counts import Tokenizer, count_tokens, length_histogram
from cartlake.llm.toxicity import fit_toxicity_model, score_toxicity
from cartlake.llm.vector_search import quantize, top_inner_products

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the document count per token length and the tokens retained at that context limit."""
    token_counts_df = count_tokens(
        _read_texts(spark, data_dir), Tokenizer.from_file(tokenizer_path)
    )
    return length_histogram(token_counts_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents."""
    return score_documents(_read_texts(spark, data_dir)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for every 50th id."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding"))
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language and span count. A quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third is held out from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        size("sentences").alias("n_offending_sentences"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
), windows AS (
    SELECT item_id::VARCHAR AS item, words[start : start + 12] AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 11, 2))) AS starts(start)
    WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, place, words[1 : size] AS passage
    FROM ahead, (SELECT DISTINCT len(passage) AS size FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(passage))) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
