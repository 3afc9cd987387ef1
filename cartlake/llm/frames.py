"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.types import StructType

from cartlake.llm.arrays import slice_by_budget
from cartlake.session import overridden
from cartlake.sources.workspace import Workspace

CHUNK_BYTES = 2 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(quoted(name)).cast("string"))


def byte_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the size of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def unpack_row(table: DataFrame, /, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` and replacing any fields with the same names.

    Operators wrap their input in this struct to avoid name collisions with their own columns.
    """
    row = col("row")
    for name, value in columns.items():
        row = row.withField(quoted(name), value)
    return table.select(row.alias("row")).select("row.*")


def annotate(
    docs: DataFrame,
    text_col: str,
    compute_fn: Callable[..., pa.StructArray],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    further_inputs: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to the texts, without a shuffle.

    To bound memory use, `compute_fn` receives whole texts in chunks of about `chunk_bytes`,
    followed by any `further_inputs` columns. Only these columns are sent to the Python worker.
    Output columns replace any columns of `docs` with the same name.
    """
    output_schema = StructType.fromDDL(schema)

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_budget(byte_sizes(columns[0]), chunk_bytes)
        return pa.concat_arrays(
            [compute_fn(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    result_struct = arrow_udf(compute_in_chunks, output_schema)(
        sanitize_utf8(text_col), *further_inputs
    )
    # The generator blocks predicate pushdown, so filtering on a new column does not rerun the UDF.
    return docs.select(
        *map(quoted, docs.drop(*output_schema.names).columns),
        inline(array(result_struct)),
    )


def materialize(
    table: DataFrame, options: dict[str, str | int] | None = None
) -> DataFrame:
    """Write an intermediate DataFrame to shared storage as Parquet and read it back.

    The result survives executor loss, so upstream shuffle files are cleaned up immediately
    instead of accumulating until the application ends.
    """
    spark = table.sparkSession
    path = Workspace(spark).path("table")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        table.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
