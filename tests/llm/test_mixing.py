"""Test source mixing against hand-computed targets, and cube sampling for balance and bias."""

import random
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import cube
from cartlake.llm.mixing import BLOCK_UNITS, apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, split_on_whitespace
from tests.support import assert_rows

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.mark.parametrize("spread", [1, 3, 5_000])
def test_flight_phase_preserves_totals_and_leaves_few_fractional_units(spread):
    rng = np.random.default_rng(spread)
    sizes = rng.integers(spread, size=3_000)
    initial_probs = rng.random(3_000)
    flight_probs = cube.flight(initial_probs, sizes, rng)
    assert len(cube.find_fractional_units(flight_probs)) <= cube.LANDING_UNITS
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (initial_probs.sum(), initial_probs @ sizes)
    )
    assert len(cube.find_fractional_units(cube.landing(flight_probs, sizes))) == 0


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 1_000, size=60)
    inclusion_probs = rng.random(60)
    empirical_probs = np.mean(
        [cube.flight(inclusion_probs, sizes, rng) for _ in range(2_000)], axis=0
    )
    assert empirical_probs == pytest.approx(inclusion_probs, abs=0.045)


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    docs = table(
        [(name,) for name in ["b", None, "😀", "B", "～", "b", ""]], "source STRING"
    )
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("", 5), ("B", 2), ("b", 1), ("～", 5), ("😀", 2), (None, 1)],
    )


def test_redistributes_excess_budget_from_capped_sources(table):
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unweighted": 50}
    rows = [(i, "w " * size, name) for i, (name, size) in enumerate(sizes.items())]
    weights = table(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("empty", 5.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(table(rows, DOCS_WITH_SOURCE_SCHEMA), weights)
    excluded_sources = [("empty", 0.0, 0), ("unweighted", 0.0, 0)]
    assert_rows(
        plan.select("source", "target", "copies"),
        [("a", 30.0, 3), ("b", 300.0, 3), ("c", 720.0, 1), *excluded_sources],
    )
    capped_plan = plan_mix(
        table(rows, DOCS_WITH_SOURCE_SCHEMA), weights, total_words=10**6
    )
    assert_rows(capped_plan.select("taken"), [(30,), (300,), (2670,), (0,), (0,)])


@pytest.mark.parametrize("block_units", [BLOCK_UNITS, 100])
def test_meets_word_and_document_targets_regardless_of_partitioning(table, block_units):
    rng = random.Random(0)
    texts = [
        "w " * int(rng.lognormvariate(4, 1)) for _ in range(3_000)
    ] + EDGE_CASE_TEXTS
    rows = [
        (i, text, rng.choice(["hot", "hot", "other", None]))
        for i, text in enumerate(texts)
    ]
    docs = table(rows, DOCS_WITH_SOURCE_SCHEMA)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan, repartitioned_plan = (
        plan_mix(df, weights, block_units=block_units).sort("doc_id").toPandas()
        for df in (docs, docs.repartition(5))
    )
    assert plan.equals(repartitioned_plan)
    assert plan["size"].tolist() == [len(split_on_whitespace(text)) for text in texts]
    for _, group in plan.groupby("source", dropna=False):
        target = group.target.iloc[0]
        rate = (group.target / group.source_size).iloc[0]
        assert group.taken.sum() == pytest.approx(target, abs=10)
        assert group.copies.sum() == pytest.approx(rate * len(group), abs=4)
        assert set(group.copies) == {int(rate), int(rate) + 1}


def test_upsamples_with_null_keys_duplicates_and_column_name_collision(table):
    rows = [
        (None, "a b", None, "x"),
        *[(1, "c", "s", "x")] * 2,
        (2, "d e f g h i", "t", None),
    ]
    docs = table(rows, f"{DOCS_WITH_SOURCE_SCHEMA}, epoch STRING")
    mixed = apply_mix(
        docs, plan_mix(docs, table([(None, 3.0), ("s", 2.0)], WEIGHTS_SCHEMA))
    )
    assert mixed.columns == docs.columns
    assert Counter((row.doc_id, row.epoch) for row in mixed.collect()) == Counter(
        [(None, 1), (None, 2), (None, 3), *[(1, 1), (1, 2)] * 2]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(table, rows):
    docs = table(rows, DOCS_WITH_SOURCE_SCHEMA)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert plan.count() == len(rows)
    assert apply_mix(docs, plan).collect() == []
