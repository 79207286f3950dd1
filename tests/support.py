"""Test helpers for reading, writing and comparing small tables."""

import datetime as dt
import io
import math
import random
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.sources.tables import SCHEMAS


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def write_files(base_dir, contents):
    for name, content in contents.items():
        Path(base_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(base_dir, name).write_bytes(content)
    return str(base_dir)


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples or dicts, using the schema of the standard table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_mean_reverting_quotes(num_series, length):
    """Generate synthetic ``rate_history`` rows with mean-reverting rates, so that a low rate tends to rise."""
    rng = random.Random(0)
    start = dt.datetime(2024, 1, 1)
    keys = (
        (series_id, start + dt.timedelta(hours=hour))
        for hour in range(length)
        for series_id in range(num_series)
    )
    return [
        (
            quote_id,
            series_id,
            quoted_at,
            *(rng.gauss(mean, 1) for mean in (70, 80, 90)),
            quoted_at,
        )
        for quote_id, (series_id, quoted_at) in enumerate(keys)
    ]


def spy_on(monkeypatch, target, name):
    """Patch a function and return a list that records each call's positional arguments. The original still runs."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def shuffled_columns(df):
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df, "formatted")
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def max_partition_size(df, size_expr="count(*)"):
    return max(
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(expr(size_expr)).collect()
    )


def write_rows(data_dir, name, rows, files=1):
    """Write rows as the standard table ``name``, distributed round-robin across ``files`` Parquet files."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True)
    for part in range(files):
        pq.write_table(
            make_arrow_table(name, rows[part::files]), table_dir / f"{part}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.register("stored", pq.read_table(path))
                connection.execute(f"CREATE TABLE {path.stem} AS SELECT * FROM stored")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(collect(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {row}"


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list) and value is not None
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]
