"""Test that count tables give exact totals with bounded group sizes for any number of shards."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cartlake.llm import count_tables
from cartlake.llm.count_tables import CountTables, build_requests, totals_from_replies
from cartlake.llm.language_model import score_documents
from cartlake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    generate_text,
    record_results,
)

OPERATORS = {
    "substrings": lambda docs, **kwargs: remove_repeated_passages(
        docs, window=4, **kwargs
    ),
    "own_model": lambda docs, **kwargs: score_documents(docs, order=2, **kwargs),
    "other_model": lambda docs, **kwargs: score_documents(
        docs, docs.where("doc_id < 20"), order=2, **kwargs
    ),
}


def test_hot_key_is_aggregated_in_bounded_groups(spark, monkeypatch):
    rng = np.random.default_rng(0)
    tables = CountTables(senders=200, fan_in=8)
    materialized = []
    monkeypatch.setattr(
        count_tables,
        "materialize",
        record_results(count_tables.materialize, materialized),
    )
    hot_key, *other_keys = rng.integers(2**64, size=500, dtype=np.uint64)
    keys_by_shard = [
        np.sort([hot_key, *rng.choice(other_keys, 20, replace=False)])
        for _ in range(200)
    ]
    requests = [
        build_requests(0, shard, keys, np.ones(len(keys), np.int64), tables.buckets)
        for shard, keys in enumerate(keys_by_shard)
    ]
    replies = tables.answer(spark.createDataFrame(pa.concat_tables(requests))).toArrow()

    expected = Counter(np.concatenate(keys_by_shard))
    for shard, keys in enumerate(keys_by_shard):
        totals = totals_from_replies(
            keys, replies.filter(pc.equal(replies["shard"], shard))
        )
        assert totals.tolist() == [expected[key] for key in keys]
    aggregation_levels = [df for df in materialized if "region" in df.columns]
    assert len(aggregation_levels) == 2
    for df in aggregation_levels:
        assert df.groupBy("region", "bucket").count().where("count > 20").isEmpty()


@pytest.mark.parametrize("name", OPERATORS)
def test_tree_aggregation_matches_direct_aggregation(table, name):
    rng = random.Random(0)
    docs = table(
        make_doc_rows(
            [generate_text(rng, 40, vocabulary=9) for _ in range(30)] + EDGE_CASE_TEXTS
        ),
        DOCS_SCHEMA,
    )
    direct_result = OPERATORS[name](docs).sort("doc_id").toPandas()
    tree_result = (
        OPERATORS[name](docs, shard_bytes=1_000, fan_in=5).sort("doc_id").toPandas()
    )
    assert tree_result.round(6).equals(direct_result.round(6))


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="at least two"):
        CountTables(senders=3, fan_in=1)
