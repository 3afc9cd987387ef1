import pytest
from pyspark.sql.functions import col

from cartlake.operators import dedup, joins, quality, ranking, upsert
from cartlake.operators.sampling import seeded_sample
from tests.support import assert_rows, collect_rows

VERSIONS_SCHEMA = "id INT, version INT, value STRING"


def test_dedup_sorts_nulls_last_in_both_directions(table):
    df = table(
        [(1, None, "null"), (1, 1, "old"), (1, 2, "new"), (2, None, "only")],
        VERSIONS_SCHEMA,
    )
    assert_rows(
        dedup.get_earliest_records(df, ["id"], ["version"]),
        [(1, 1, "old"), (2, None, "only")],
    )
    assert_rows(
        dedup.get_latest_records(df, ["id"], ["version"]),
        [(1, 2, "new"), (2, None, "only")],
    )


def test_foreign_key_checks_ignore_duplicate_parents_and_null_keys(table):
    facts = table([(1,), (1,), (3,), (3,), (None,)], "id INT")
    parent = table([(1,), (1,), (2,), (None,)], "id INT")
    expected_flags = [(1, True), (1, True), (3, False), (3, False), (None, False)]
    assert_rows(joins.filter_matched_rows(facts, parent, "id"), [(1,), (1,)])
    assert_rows(joins.with_match_flag(facts, parent, "id", "known"), expected_flags)
    assert_rows(joins.find_orphan_keys(facts, parent, "id"), [(3, 2)])
    assert_rows(joins.find_unreferenced_rows(parent, facts, "id"), [(2,), (None,)])


def test_top_k_per_group_keeps_ties_and_ranks_nulls_last(table):
    rows = [
        ("a", 9),
        ("a", 9),
        ("a", 5),
        ("a", 1),
        ("a", None),
        (None, 2),
        (None, None),
    ]
    top_k = ranking.top_k_per_group(
        table(rows, "g STRING, x INT").repartition(5), ["g"], "x", 2
    )
    assert_rows(
        top_k, [("a", 9, 1), ("a", 9, 1), ("a", 5, 2), (None, 2, 1), (None, None, 2)]
    )


def test_samples_are_deterministic_nested_and_seed_dependent(spark):
    def sample_ids(df, fraction, seed):
        return {row.id for row in seeded_sample(df, "id", fraction, seed).collect()}

    ids = spark.range(50_000)
    baseline = sample_ids(ids, 0.02, 42)
    assert 880 < len(baseline) < 1120
    assert baseline == sample_ids(ids.repartition(3), 0.02, 42)
    assert baseline < sample_ids(ids, 0.05, 42)
    assert len(baseline & sample_ids(ids, 0.02, 43)) < 60


def test_upsert_keeps_latest_record_and_is_idempotent(table):
    base = table([(1, 5, "base"), (2, 5, "base"), (3, 5, "base")], VERSIONS_SCHEMA)
    updates = table(
        [(1, 4, "stale"), (2, 5, "tie"), (3, 6, "newer"), (4, 1, "new")],
        VERSIONS_SCHEMA,
    )
    result = upsert.upsert_latest(base, updates, ["id"], ["version"])
    assert_rows(result, [(1, 5, "base"), (2, 5, "tie"), (3, 6, "newer"), (4, 1, "new")])
    assert_rows(
        upsert.upsert_latest(result, updates, ["id"], ["version"]), collect_rows(result)
    )


def test_merge_uses_entire_source_row_regardless_of_version(table):
    target = table([(1, 5, "a"), (2, 5, "b")], VERSIONS_SCHEMA)
    source = table([(2, 1, None), (3, None, None)], VERSIONS_SCHEMA)
    expected = [
        (1, 5, "a", "kept"),
        (2, 1, None, "updated"),
        (3, None, None, "inserted"),
    ]
    assert_rows(upsert.merge(target, source, ["id"]), expected)


def test_merge_rejects_duplicate_source_keys(table):
    source = table([(2, 1, "x"), (2, 2, "y")], VERSIONS_SCHEMA)
    with pytest.raises(quality.QualityError, match="merge_source_unique"):
        upsert.merge(table([], VERSIONS_SCHEMA), source, ["id"])


def test_diff_detects_inserts_deletes_and_changes_to_null(table):
    old = table(
        [(1, 0, "same"), (2, 0, "a"), (3, 0, None), (4, 0, None)], VERSIONS_SCHEMA
    )
    new = table(
        [(1, 9, "same"), (2, 0, None), (3, 0, None), (5, 0, None)], VERSIONS_SCHEMA
    )
    changes = upsert.diff_tables(old, new, ["id"], ["value"]).select("id", "change")
    assert_rows(changes, [(2, "changed"), (4, "deleted"), (5, "inserted")])
    assert upsert.diff_tables(old, old, ["id"], ["value"]).isEmpty()


def test_quality_checks_count_violations(table):
    df = table(
        [(1, -1, "a"), (1, 0, None), (None, None, "b"), (None, 2, "c")], VERSIONS_SCHEMA
    )
    checks = [
        quality.unique("unique", ["id"]),
        quality.not_null("filled", ["id", "value"]),
        quality.not_negative("signed", "version"),
        quality.not_empty("some"),
        quality.not_empty("large", counting=col("version") > 2),
    ]
    with pytest.raises(quality.QualityError) as exc_info:
        quality.enforce_checks(quality.evaluate(df, checks))
    assert exc_info.value.failures == {
        "unique": 1,
        "filled": 3,
        "signed": 1,
        "large": 1,
    }
    assert quality.failures(quality.evaluate(df.limit(0), checks)) == {
        "some": 1,
        "large": 1,
    }


def test_compare_rows_counts_duplicates_and_is_null_safe(table):
    left = table([(1, None, "a")] * 3 + [(2, 2, "b")], VERSIONS_SCHEMA)
    right = table([(1, None, "a"), (2, 2, "b"), (None, None, None)], VERSIONS_SCHEMA)
    assert collect_rows(quality.compare_rows(left, right)) == [(4, 3, 2, 1)]
