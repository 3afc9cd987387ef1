"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

1. Compute banded MinHash signatures map-side and collapse exact duplicates into one node.
2. Shuffle the nodes by band hash. Nodes that share an LSH bucket are candidates.
3. Verify the candidates on their full n-gram sets. `verification` avoids materializing a row per
   pair: it returns each node's link count and a few edges that preserve connectivity.
4. Compute the duplicate clusters as the connected components of those edges.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.arrays import to_list_array, to_struct_array
from cartlake.llm.components import connected_components
from cartlake.llm.frames import annotate, byte_sizes, materialize, quoted, sanitize_utf8
from cartlake.llm.minhash import Banding, Shingles
from cartlake.llm.verification import CELL_BYTES, Verifier
from cartlake.operators.dedup import get_earliest_records
from cartlake.operators.joins import join_dimension

_NODE_KEYS = ["node", "digest"]


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on ASCII whitespace; a text with fewer than `shingle_words` words
    is a single n-gram. Pairs below the threshold are never linked. A pair exactly at the threshold
    is found with probability `recall`, and more similar pairs with higher probability.

    Returns each document's id, `class_id` (the smallest id in its connected component) and
    `n_links` (the number of other documents linked to it, including exact duplicates). Texts that
    are null or have no words are never linked. Rows with a null id are dropped. Rows that share an
    id are treated as one document, using the text with the smallest digest.
    """
    texts = _to_nodes(docs, id_col, text_col).drop("row")
    clusters_df = _cluster_duplicates(
        texts, Verifier(threshold, shingle_words, cell_bytes), recall
    )
    return clusters_df.select(col("node").alias(id_col), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id per `jaccard_join` cluster.

    All columns are preserved. Rows with a null id belong to no cluster and are always kept.
    """
    nodes_df = _to_nodes(docs, id_col, text_col)
    clusters_df = _cluster_duplicates(
        nodes_df.drop("row"), Verifier(threshold, shingle_words), recall
    )
    canonical_df = nodes_df.drop("text").join(
        clusters_df.filter("node = class_id"), _NODE_KEYS, "left_semi"
    )
    null_id_df = docs.filter(isnull(quoted(id_col)))
    return canonical_df.dropDuplicates(_NODE_KEYS).select("row.*").union(null_id_df)


def _to_nodes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return `node`, `text`, its `digest` and the original `row` for rows with a non-null id."""
    digest = unhex(sha2(coalesce(quoted(text_col), lit("")), 256))
    return docs.filter(isnotnull(quoted(id_col))).select(
        col(quoted(id_col)).alias("node"),
        sanitize_utf8(text_col).alias("text"),
        digest.alias("digest"),
        struct("*").alias("row"),
    )


def _cluster_duplicates(
    texts: DataFrame, verifier: Verifier, recall: float
) -> DataFrame:
    """Cluster the documents and return `node`, `digest`, `class_id` and `n_links` for each."""
    lsh_fn = partial(
        _compute_lsh_buckets,
        Banding.for_recall(verifier.threshold, recall),
        verifier.width,
    )
    signatures_df = annotate(
        texts, "text", lsh_fn, "size BIGINT, buckets ARRAY<BIGINT>"
    ).drop("text")
    documents_df = materialize(
        get_earliest_records(signatures_df, ["node"], ["digest"])
    )
    nodes_df = materialize(
        documents_df.filter(size("buckets") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            *_any_value_aggs("size", "buckets")
        )
    )
    candidates_df = materialize(_find_shared_buckets(nodes_df))
    min_leaders_df = candidates_df.groupBy("node").agg(F.min("leader").alias("home"))
    candidate_texts_df = texts.join(
        nodes_df.drop("buckets").join(min_leaders_df, "node"), _NODE_KEYS
    )
    candidate_texts_df = materialize(candidate_texts_df.dropDuplicates(_NODE_KEYS))
    verified_df = verifier.links(candidates_df.drop("leader"), candidate_texts_df)

    components_df = connected_components(
        verified_df.filter("node != parent").select("node", "parent")
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    clusters_df = (
        nodes_df.join(components_df, "node", "left")
        .join(link_counts_df, "node", "left")
        .select(
            "digest",
            coalesce("parent", "node").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
    )
    return join_dimension(
        documents_df.select("node", "digest"), clusters_df, "digest", "left"
    ).withColumns(
        {"class_id": coalesce("class_id", "node"), "n_links": zeroifnull("n_links")}
    )


def _any_value_aggs(*col_names: str) -> list[Column]:
    """Return `first` aggregates for columns that are constant within a group."""
    return [first(name).alias(name) for name in col_names]


def _compute_lsh_buckets(
    banding: Banding, shingle_words: int, texts: pa.Array
) -> pa.StructArray:
    text_idx, buckets = banding.buckets(Shingles.of(texts, shingle_words))
    buckets_per_text = to_list_array(
        buckets.ravel(), np.repeat(text_idx, banding.bands), len(texts)
    )
    return to_struct_array(size=byte_sizes(texts), buckets=buckets_per_text)


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return each `node` of every `bucket` with multiple members, and that bucket's `leader`."""
    node_buckets_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    # Choose leaders by hash so that ids correlated with content cannot form long chains.
    buckets_df = node_buckets_df.groupBy("bucket").agg(
        F.min(xxhash64("node")).alias("leader"), count("*").alias("members")
    )
    return join_dimension(
        node_buckets_df, buckets_df.filter("members > 1").drop("members"), "bucket"
    )
