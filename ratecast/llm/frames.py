"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.errors import TrainingError
from ratecast.llm.words import slice_batch
from ratecast.session import new_work_dir

MAX_BROADCAST_ROWS = 1_000_000

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = 4 * 1024 * 1024

TextFunction = Callable[[pa.StringArray], Mapping[str, Sequence]]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def clean_text(text: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(text).cast("string")), lit(""))


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_text_columns(
    rows: DataFrame, text: str, schema: str, start: Callable[[], TextFunction]
) -> DataFrame:
    """Add the columns in ``schema``, computed from the text column in batches of about 1 MB.

    ``start`` is a factory, called once per task, that returns the function to apply to each batch. Only the text
    column is sent to the Python workers, and there is no shuffle.
    """
    _bound_arrow_batches(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start()
        for texts in batches:
            for batch_slice in slice_batch(texts):
                yield pa.RecordBatch.from_pydict(
                    compute(texts[batch_slice]), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a filter on one of the new columns does not evaluate it a second time.
    return with_fields(
        rows, compute_text_columns.asNondeterministic()(clean_text(text))
    )


def map_text_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on rows with full texts, then release unused memory, since workers are reused across tasks."""
    _bound_arrow_batches(rows.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_batches, schema)


def _bound_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit. Rows are never split.

    Spark defaults to 10,000 rows per batch, and each batch is buffered several times in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH_BYTES)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss and have size statistics.

    Materialize an aggregate before joining it back to its source rows. Both sides of the join are then plain
    shuffles, which lets adaptive query execution split skewed partitions.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough, to avoid shuffling the texts."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def sample_per_label(
    rows: DataFrame, label: str, key: str, size: int, max_labels: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of up to ``size`` rows per non-null label, and each label's total row count.

    The rows with the smallest hashes of ``key`` are selected. To avoid collecting all of a label's rows, its count
    is used to prefilter candidate hashes, which then determine the cutoff. The sample is deduplicated by label and key.
    """
    rows = rows.where(col(label).isNotNull())
    counts = dict(rows.groupBy(label).count().limit(max_labels + 1).collect())
    if len(counts) > max_labels:
        raise TrainingError(f"{label} has more than {max_labels} values")
    if not counts:
        return rows.limit(0), counts

    def lookup_by_label(values: Mapping) -> Column:
        return create_map(
            *(lit(x) for name in counts for x in (name, values.get(name, 1.0)))
        )[col(label)]

    key_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    candidates = rows.where(
        key_hash
        < lookup_by_label(
            {name: (2 * size + 50) / count for name, count in counts.items()}
        )
    )
    cutoffs = candidates.groupBy(label).agg(
        array_max(F.slice(sort_array(collect_set(key_hash)), 1, size))
    )
    sampled = rows.where(key_hash <= lookup_by_label(dict(cutoffs.collect())))
    return (
        sampled.groupBy(label, key)
        .agg(F.min(F.struct(*rows.columns)).alias("row"))
        .select("row.*"),
        counts,
    )
