"""Detect benchmark contamination in the documents of a training corpus.

Fingerprints from `winnowing` are joined using one of two equivalent strategies, chosen by the
measured benchmark size. A small benchmark is broadcast to the tasks, so the corpus is scanned
once without a shuffle. A larger one uses a shuffle join on the fingerprints to find candidate
benchmark items for each document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    struct,
    try_divide,
    xxhash64,
)

from cartlake.llm.arrays import (
    interval_mask,
    group_sums,
    to_list_array,
    to_struct_array,
    find_runs,
)
from cartlake.llm.frames import annotate, materialize, quoted, unpack_row, sanitize_utf8
from cartlake.llm.winnowing import FingerprintIndex, Fingerprints, WinnowedTexts
from cartlake.operators.joins import join_dimension

MAX_BROADCAST_BYTES = 8 * 2**20
_FINGERPRINT_SCHEMA = "n_words BIGINT, fingerprints ARRAY<BIGINT>"
_COLUMNS = {
    "n_words": "BIGINT",
    "n_hit": "BIGINT",
    "item_ids": "ARRAY<STRING>",
    "hits": "ARRAY<STRUCT<start INT, end INT>>",
}
_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap_ratio: float = 0.05,
    text_col: str = "text",
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag every word covered by an n-gram of `window` words shared with a benchmark item.

    `benchmark` must have `item_id` and `text`. An item shorter than `window` is a single n-gram,
    and an item with no words is ignored. Tokenisation lowercases A-Z and splits on
    non-alphanumeric ASCII characters.

    Returns all input rows, including duplicates, with `n_words`, `n_hit`, `hits` (character
    spans), `item_ids` (distinct, sorted strings) and `contaminated`. A row is contaminated if any
    words match and they make up at least `min_overlap_ratio` of its words. Existing columns with
    these names are replaced. Null text has no words. Items with a null ID still match but are
    omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_utf8("text").alias("text")
    )
    items = items.filter("text != ''").distinct()
    benchmark_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if benchmark_bytes <= max_shipped_bytes:
        local_items = items.toArrow()
        index = FingerprintIndex(local_items["text"], window)
        ids = local_items["item_id"].combine_chunks()
        annotated = annotate(docs, text_col, partial(_match, index, ids), _SCHEMA)
    else:
        annotated = _match_with_shuffle_join(docs, items, window, text_col)
    meets_threshold = try_divide("n_hit", "n_words") >= min_overlap_ratio
    return annotated.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _match(index: FingerprintIndex, ids: pa.Array, texts: pa.Array) -> pa.StructArray:
    winnowed = WinnowedTexts(texts)
    words = winnowed.words
    is_hit = np.zeros(len(words), bool)
    encoded_pairs = np.zeros(0, np.int64)
    for starts, ends, item_indices in index.shared_runs(winnowed):
        is_hit |= interval_mask(starts, ends, len(words))
        encoded_pairs = np.union1d(
            encoded_pairs, item_indices * len(texts) + words.owners[starts]
        )
    item_indices, text_indices = np.divmod(encoded_pairs, len(texts))
    matches = pa.table(
        {"owner": text_indices, "id": ids.take(item_indices)}
    ).drop_null()
    matches = matches.group_by(["owner", "id"], use_threads=False).aggregate([])
    matches = matches.sort_by([("owner", "ascending"), ("id", "ascending")])
    return to_struct_array(
        n_words=words.counts,
        n_hit=group_sums(is_hit, words.bounds),
        item_ids=to_list_array(
            matches["id"].combine_chunks(), matches["owner"].to_numpy(), len(texts)
        ),
        hits=words.spans(*find_runs(is_hit, words.bounds)),
    )


def _match_with_shuffle_join(
    docs: DataFrame, items: DataFrame, window: int, text_col: str
) -> DataFrame:
    """Match each document against only the benchmark items it shares a fingerprint with."""
    items = materialize(
        annotate(items, "text", partial(_winnow_items, window), _FINGERPRINT_SCHEMA)
    )
    items = items.withColumn("item", xxhash64("item_id", "text"))
    window_sizes = (
        items.filter("n_words > 0").select(least("n_words", lit(window))).distinct()
    )
    winnow = partial(_winnow_documents, [size for (size,) in window_sizes.collect()])
    texts = docs.select(
        struct(*map(quoted, docs.drop(*_COLUMNS).columns)).alias("row"),
        col(quoted(text_col)).alias("text"),
        xxhash64(quoted(text_col)).alias("digest"),
    )

    fingerprint = explode(array_distinct("fingerprints")).alias("fingerprint")
    doc_fingerprints = annotate(texts, "text", winnow, _FINGERPRINT_SCHEMA).select(
        "digest", fingerprint
    )
    candidate_pairs = join_dimension(
        doc_fingerprints, items.select("item", fingerprint), "fingerprint"
    )
    grouped_candidates = join_dimension(
        candidate_pairs.select("digest", "item").distinct(), items, "item"
    ).groupBy("digest")
    candidates = grouped_candidates.agg(
        collect_list(struct("item_id", "text")).alias("candidates")
    )
    joined = join_dimension(texts, candidates, "digest", "left")
    match = partial(_match_candidates, window)
    annotated = annotate(joined, "text", match, _SCHEMA, further_inputs=["candidates"])
    return unpack_row(annotated, **{name: col(name) for name in _COLUMNS})


def _match_candidates(
    window: int, texts: pa.Array, candidates: pa.ListArray
) -> pa.StructArray:
    items = pa.Table.from_struct_array(pc.list_flatten(candidates))
    items = items.group_by(["item_id", "text"], use_threads=False).aggregate([])
    return _match(
        FingerprintIndex(items["text"], window),
        items["item_id"].combine_chunks(),
        texts,
    )


def _winnow_items(window: int, texts: pa.Array) -> pa.StructArray:
    winnowed = WinnowedTexts(texts)
    return _group_fingerprints_by_text(
        winnowed, list(winnowed.own_fingerprints(window).values())
    )


def _winnow_documents(window_sizes: list[int], texts: pa.Array) -> pa.StructArray:
    winnowed = WinnowedTexts(texts)
    return _group_fingerprints_by_text(
        winnowed, [winnowed.fingerprints(window) for window in window_sizes]
    )


def _group_fingerprints_by_text(
    winnowed: WinnowedTexts, fingerprint_sets: list[Fingerprints]
) -> pa.StructArray:
    empty = Fingerprints(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    positions, hashes = map(np.concatenate, zip(empty, *fingerprint_sets))
    sort_order = np.argsort(positions)
    words = winnowed.words
    text_indices = words.owners[positions[sort_order]]
    hashes_by_text = to_list_array(
        hashes[sort_order].view(np.int64), text_indices, len(words.counts)
    )
    return to_struct_array(n_words=words.counts, fingerprints=hashes_by_text)
