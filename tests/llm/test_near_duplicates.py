"""Test the Jaccard join against a brute-force pairwise comparison, plus its individual steps."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import verification
from cartlake.llm.components import connected_components
from cartlake.llm.minhash import Banding, Shingles
from cartlake.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    make_doc_rows,
    generate_text,
    record_results,
)
from tests.support import assert_rows


def brute_force_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_join(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace((text or "").lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 5 * overlap >= 4 * len(shingles[a] | shingles[b])
    ]
    cluster_ids = brute_force_connected_components(shingles, pairs)
    return [
        (doc_id, cluster_ids[doc_id], sum(doc_id in pair for pair in pairs))
        for doc_id in shingles
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("cell_bytes", [2**20, 6_000])
def test_handles_duplicates_transitive_chains_and_skew(table, cell_bytes):
    rng, texts = random.Random(3), EDGE_CASE_TEXTS * 2
    for _ in range(25):
        original = generate_text(rng, rng.randrange(3, 200))
        texts += [
            apply_random_edits(rng, original, rng.randrange(5)) for _ in range(4)
        ] + [original.upper()]
    hot_text = generate_text(rng, 120)
    texts += [apply_random_edits(rng, hot_text, rng.randrange(3)) for _ in range(120)]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    rng.shuffle(texts)
    rows = make_doc_rows(texts)
    assert_rows(
        jaccard_join(table(rows, DOCS_SCHEMA), cell_bytes=cell_bytes),
        brute_force_similarity_join(rows),
    )


def test_clusters_near_identical_docs_without_pairwise_comparison(table, monkeypatch):
    rng, visits = random.Random(9), []
    original = generate_text(rng, 300)
    texts = [f"{apply_random_edits(rng, original, 1)} copy{i}" for i in range(3_000)]
    monkeypatch.setattr(
        verification, "_visits", record_results(verification._visits, visits)
    )
    assert_rows(
        jaccard_join(table(make_doc_rows(texts), DOCS_SCHEMA)),
        [(i, 0, 2_999) for i in range(3_000)],
    )
    assert visits[0].isEmpty()


def test_similarity_threshold_is_inclusive(table):
    words = generate_text(random.Random(4), 105).split()
    other_words = generate_text(random.Random(5), 105).split()
    texts = [
        " ".join(part)
        for part in (words[:84], words[:104], other_words[:84], other_words)
    ]
    assert_rows(
        jaccard_join(table(make_doc_rows(texts), DOCS_SCHEMA)),
        [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)],
    )


def test_keeps_one_row_per_cluster_regardless_of_other_columns(table):
    text = generate_text(random.Random(6), 100)
    rows = [
        ("b", text, 1, 1),
        ("a", f"{text} more", 2, None),
        ("a", f"{text} more", 2, None),
        (None, text, 3, 3),
        ("c", None, 4, 4),
        ("d", None, 5, 5),
    ]
    docs = table(rows, "name STRING, text STRING, digest INT, node INT")
    assert_rows(drop_near_duplicates(docs, id_col="name"), rows[2:])
    assert_rows(
        jaccard_join(docs, id_col="name"),
        [("a", "a", 1), ("b", "a", 1), ("c", "c", 0), ("d", "d", 0)],
    )


def test_empty_corpus_returns_no_rows(table):
    assert jaccard_join(table([], DOCS_SCHEMA)).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall_at(0.8) < 0.9999 > Banding(192 // 7, 7).recall_at(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999)


def test_band_collision_rate_matches_theoretical_probability():
    rng, texts = random.Random(7), []
    for _ in range(500):
        words = generate_text(rng, 104).split()
        texts += [" ".join(words[:84]), " ".join(words)]
    _, buckets = Banding(31, 6).buckets(Shingles.of(pa.array(texts), 5))
    collisions = buckets[0::2] == buckets[1::2]
    assert np.mean(collisions) == pytest.approx(0.8**6, abs=0.015)
    assert collisions.any(axis=1).all()


def test_connected_components_on_long_path_and_star_graph(table):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 350) for leaf in range(300, 400) if leaf != 350),
    ]
    directed_edges = table(
        [(max(edge), min(edge)) for edge in edges * 2], "node BIGINT, parent BIGINT"
    )
    roots = brute_force_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(directed_edges),
        [(n, r) for n, r in roots.items() if n != r],
    )
