"""Tests for CSV, JSON Lines, raw text and Parquet I/O. The corrupt inputs are synthetic."""

from datetime import UTC, date, datetime
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from cartlake.session import overridden
from cartlake.sources import csv_files, json_lines, parquet, raw_lines
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows, get_data_file_mtimes, collect_rows


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (csv_files.write_csv, csv_files.read_written_csv),
        (json_lines.write_json_lines, json_lines.read_json_lines),
    ],
)
def test_text_formats_round_trip_and_overwrite_existing_output(
    spark, table, tmp_path, write, read
):
    ts = datetime(2026, 3, 8, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_STRINGS, "\uffff", "ends in cr\r", "\n", "a"]
    rows = [(text, ts, ts.replace(tzinfo=UTC), 0.1 + 0.2) for text in texts]
    df = table([*rows, (None,) * 4], "a STRING, b TIMESTAMP_NTZ, c TIMESTAMP, d DOUBLE")
    for _ in range(2):
        write(df, str(tmp_path))
    assert_rows(read(spark, str(tmp_path), df.schema), collect_rows(df))


def test_missing_csv_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        csv_files.read_csv_inferred(spark, str(tmp_path / "nowhere.csv"))


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1,2,3\n"])
def test_strict_read_fails_on_swapped_columns_and_malformed_rows(
    spark, tmp_path, content
):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), "a INT, b INT").collect()


def test_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,name,amount,day\n1,007,2.5,2026-01-02\n")
    df = csv_files.read_csv_inferred(spark, str(tmp_path), text_columns={"name"})
    assert collect_rows(df) == [(1, "007", 2.5, date(2026, 1, 2))]


def test_exports_are_conformed_to_schema_by_column_name(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b"on,id,extra\r\nTrue,12.0,x\r\nperhaps,12.5,x\r\n"
    )
    schema = "id INT, on BOOLEAN, note STRING"
    df = csv_files.read_csv_export(spark, str(tmp_path), schema, optional={"note"})
    assert_rows(df, [(12, True, None), (None, None, None)])
    with pytest.raises(ValueError, match="lacks the columns note"):
        csv_files.read_csv_export(spark, str(tmp_path), schema)


@pytest.mark.parametrize("split_bytes", [2_000, 2**27])
@pytest.mark.parametrize(
    "read",
    [
        csv_files.read_csv_inferred,
        partial(csv_files.read_csv_export, schema="id INT, note STRING"),
    ],
    ids=["inferred", "export"],
)
def test_irregular_csv_parsing_is_independent_of_input_splits(
    spark, tmp_path, read, split_bytes
):
    block = b'1,lf\n2,crlf\r\n\n   \nid,note\n3,12" pan\n4,"a,""b"""\r\n'
    (tmp_path / "in.csv").write_bytes(b"id,note\r\n" + block * 200)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read(spark, str(tmp_path))
        assert (df.rdd.getNumPartitions() > 1) == (split_bytes == 2_000)
        assert df.dtypes == [("id", "int"), ("note", "string")]
        assert_rows(df, [(1, "lf"), (2, "crlf"), (3, '12" pan'), (4, 'a,"b"')] * 200)


def test_multiline_fields_are_opt_in(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,note\n1,"two\nlines"\n')
    read = partial(
        csv_files.read_csv_export, spark, str(tmp_path), "id INT, note STRING"
    )
    assert_rows(read(multi_line=True), [(1, "two\nlines")])
    assert_rows(read(), [(1, "two"), (None, None)])


def test_raw_lines_preserve_byte_order_mark(spark, table, tmp_path):
    rows = [("a", 1, "\ufeffid"), ("a", 2, "1")]
    lines_df = table(rows, "file_name STRING, line_no INT, line STRING")
    raw_lines.write_raw_lines(lines_df, str(tmp_path / "raw"))
    stored_df = raw_lines.read_raw_lines(spark, str(tmp_path / "raw"), line_break="\n")
    assert_rows(stored_df.filter("line != ''"), [("a", "\ufeffid"), ("a", "1")])


def test_raw_lines_preserve_source_file_names(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(b"one\r\n two \r\n")
    lines_df = raw_lines.read_raw_lines(spark, str(tmp_path))
    assert_rows(lines_df, [("a b+c%20.csv", "one"), ("a b+c%20.csv", " two ")])


def test_raw_lines_are_written_in_order(table, tmp_path):
    rows = [(f"a{i % 2}", 100 - i, str(i)) for i in range(100)]
    lines_df = table(rows, "file_name STRING, line_no BIGINT, line STRING")
    raw_lines.write_raw_lines(lines_df, str(tmp_path / "raw"))
    (part_file,) = (tmp_path / "raw" / "file_name=a0").glob("part-*")
    assert part_file.read_text().split() == [str(i) for i in range(98, -1, -2)]


def test_partition_values_round_trip_as_strings(table, tmp_path):
    rows = [(text or None, i) for i, text in enumerate(EDGE_CASE_STRINGS)]
    assert_rows(
        parquet.store(table(rows, "city STRING, n INT"), str(tmp_path), ["city"]), rows
    )


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table, tmp_path):
    schema = "n INT, day INT"
    parquet.write_parquet(table([(1, 1), (2, 2)], schema), str(tmp_path), ["day"])
    mtimes_before = get_data_file_mtimes(tmp_path / "day=1")
    parquet.replace_partitions(table([(3, 2)], schema), str(tmp_path), ["day"])
    assert_rows(parquet.read_parquet(spark, str(tmp_path), schema), [(1, 1), (3, 2)])
    assert get_data_file_mtimes(tmp_path / "day=1") == mtimes_before


def test_full_overwrite_drops_stale_partitions_even_in_dynamic_mode(
    spark, table, tmp_path
):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for day in (1, 2):
            stored_df = parquet.store(
                table([(0, day)], "n INT, day INT"), str(tmp_path), ["day"]
            )
    assert_rows(stored_df, [(0, 2)])


@pytest.mark.parametrize(("narrow", "wide"), [("01", "02"), ("02", "01")])
def test_read_batches_merges_schemas(spark, table, tmp_path, narrow, wide):
    parquet.write_batch(table([(1,)], "id INT"), str(tmp_path), narrow)
    parquet.write_batch(
        table([(2, "web")], "id INT, channel STRING"), str(tmp_path), wide
    )
    assert_rows(
        parquet.read_batches(spark, str(tmp_path)),
        [(1, None, narrow), (2, "web", wide)],
    )
