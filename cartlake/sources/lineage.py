"""Lineage columns that record each row's source file and ingestion time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from cartlake.functions.times import utc_day

LINEAGE_COLUMNS = ("source_file", "ingested_at", "load_date")


def with_lineage(table: DataFrame, source: str = "_metadata.file_path") -> DataFrame:
    """Add source file, ingestion timestamp and UTC load date columns.

    The timestamp is fixed when an action starts, so all rows in a single write share it.
    """
    now = current_timestamp()
    return table.withColumns(
        dict(zip(LINEAGE_COLUMNS, (col(source), now, utc_day(now))))
    )
