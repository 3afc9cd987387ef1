"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from cartlake.llm.decontamination import MAX_BROADCAST_BYTES, find_contamination
from cartlake.llm.winnowing import WinnowedTexts
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows, generate_text
from tests.support import assert_rows, get_final_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_shipped_bytes", [MAX_BROADCAST_BYTES, -1]
)


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def assert_matches_brute_force(table, texts, items, max_shipped_bytes):
    docs = table(make_doc_rows(texts), DOCS_SCHEMA)
    benchmark = table(items, ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, max_shipped_bytes=max_shipped_bytes)
    assert_rows(result.drop("text", "hits"), brute_force_contamination(texts, items))


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_varying_quote_lengths_and_edge_case_items(table, max_shipped_bytes):
    rng = random.Random(0)
    items = make_doc_rows(
        [generate_text(rng, length) for length in range(1, 40)]
        + [None, "?!", "again " * 20]
    )
    items += [(100, items[20][1]), (100, items[21][1]), items[22], (None, items[23][1])]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(400):
        words = rng.choice(items[:39])[1].split()
        start = rng.choice([0, rng.randrange(len(words))])
        quote = rng.choice([" ", ", ", "_"]).join(
            words[start : start + rng.randrange(10, 20)]
        )
        quote = rng.choice([quote, quote.replace("w", "W"), quote.upper()])
        texts.append(
            f"{generate_text(rng, rng.randrange(300))} {quote} {generate_text(rng, rng.randrange(3))}"
        )
    texts += [
        f"{items[0][1]} {generate_text(rng, n_filler_words)}"
        for n_filler_words in (19, 19, 20)
    ]
    assert_matches_brute_force(table, texts, items, max_shipped_bytes)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_fingerprint_ties_with_small_vocabulary(table, max_shipped_bytes):
    rng = random.Random(1)
    items = make_doc_rows(
        [generate_text(rng, rng.randrange(9, 40), vocabulary=2) for _ in range(30)]
    )
    texts = [generate_text(rng, rng.randrange(200), vocabulary=2) for _ in range(60)]
    assert_matches_brute_force(table, texts * 2, items, max_shipped_bytes)


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a", None], []), ([None], [(1, "a")])]
)
def test_handles_empty_corpus_or_benchmark(table, texts, items, max_shipped_bytes):
    assert_matches_brute_force(table, texts, items, max_shipped_bytes)


@PARAMETRIZE_JOIN_STRATEGIES
def test_reports_spans_and_handles_column_name_collisions(table, max_shipped_bytes):
    docs = table(
        [("Ö! To be, or NOT.", "old", 1)] * 2, "body STRING, n_hit STRING, `a.b` INT"
    )
    benchmark = table([(7, "to be or not")], ITEMS_SCHEMA)
    result = find_contamination(
        docs, benchmark, text_col="body", max_shipped_bytes=max_shipped_bytes
    )
    assert_rows(
        result.drop("body"), [(1, 5, 4, ["7"], [{"start": 3, "end": 16}], True)] * 2
    )


def test_small_benchmark_uses_no_shuffle_and_one_python_pass(table):
    result = find_contamination(
        table(make_doc_rows(["a b"]), DOCS_SCHEMA), table([(1, "a")], ITEMS_SCHEMA)
    )
    plan = get_final_plan(result.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_winnowing_selects_under_a_third_of_ngrams():
    winnowed = WinnowedTexts(pa.array([generate_text(random.Random(2), 10_000)]))
    assert 10_000 / 6 < len(winnowed.fingerprints(13).positions) < 10_000 / 3
