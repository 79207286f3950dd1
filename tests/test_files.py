"""Tests for decoding, parsing and cleaning supplier files."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest
from ratecast.functions.numbers import MISSING_MARKERS
from ratecast.queries import cleaning
from ratecast.streaming.files import start_cleaning_folder
from tests import brute_force
from tests.support import assert_same_rows, collect, read_rows


def test_detects_encodings(spark, data_dir):
    encodings_df = cleaning.detect_encoding(spark, data_dir)
    assert_same_rows(
        encodings_df.drop("confidence"),
        [
            {
                "file_path": file["file_path"],
                "encoding": brute_force.encoding(file["file_bytes"]),
                "n_bytes": len(file["file_bytes"]),
                "high_bytes": sum(byte > 127 for byte in file["file_bytes"]),
            }
            for file in read_rows(data_dir, "rate_files")
        ],
    )
    assert all(0 <= row["confidence"] <= 1 for row in collect(encodings_df))


def test_parses_lines_and_fields(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "rate_files"):
        header, lines = brute_force.parse_header_and_rows(file["file_bytes"])
        for line_no, fields in enumerate(lines):
            metadata = {
                "file_path": file["file_path"],
                "line_no": line_no,
                "series_id": file["series_id"],
            }
            expected.append({**metadata, "column_names": header, "fields": fields})
    assert_same_rows(cleaning.parse_rate_files(spark, data_dir), expected)


def test_lossy_read_drops_and_counts_invalid_bytes(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "rate_files"):
        if brute_force.encoding(file["file_bytes"]) in ("windows-1251", "latin1"):
            for line_no, line in enumerate(
                line for line in file["file_bytes"].splitlines() if line.strip(b" ")
            ):
                text = line.decode(errors="ignore")
                metadata = {"file_path": file["file_path"], "line_no": line_no}
                expected.append(
                    {
                        **metadata,
                        "line_text": text,
                        "lost_bytes": len(line) - len(text.encode()),
                    }
                )
    assert_same_rows(cleaning.read_files_lossy(spark, data_dir), expected)


def test_detects_column_layouts(spark, data_dir):
    result_df = cleaning.conform_columns(spark, data_dir)
    expected = []
    for file in read_rows(data_dir, "rate_files"):
        header, lines = brute_force.parse_header_and_rows(file["file_bytes"])
        layout, positions, width = brute_force.layout(header)
        expected.append(
            dict(
                zip(
                    result_df.columns,
                    (file["file_path"], layout, *positions, width, len(lines)),
                    strict=True,
                )
            )
        )
    assert_same_rows(result_df, expected)


def test_audit_counts_reconcile_with_input_lines(spark, data_dir):
    files = read_rows(data_dir, "rate_files")
    input_counts = Counter()
    for file in files:
        header, lines = brute_force.parse_header_and_rows(file["file_bytes"])
        input_counts[file["series_id"]] += len(lines) * (
            brute_force.layout(header)[0] != "rejected"
        )
    clean_counts = Counter(
        row["series_id"] for row in brute_force.preprocess_files(files)
    )
    audit = cleaning.audit_rate_files(spark, data_dir).collect()
    assert {
        row.series_id: (row.rows_clean, row.dropped_missing + row.dropped_garbled)
        for row in audit
    } == {
        series_id: (clean_counts[series_id], total - clean_counts[series_id])
        for series_id, total in input_counts.items()
        if total
    }


@pytest.fixture
def landing(tmp_path):
    # Synthetic test files with deliberately malformed records.
    files = {
        "s7/a.csv": (
            b"USD_RUB;EUR_RUB;GBP_RUB\n60,5;70,1;80,0\n61,0;;80,4\n60,8;70,3;80,2\nNA;70,0;80,1\n61.2;70,6;80,9\n"
        ),
        "s7/b копия (1).csv": (
            'Доллар;Евро;Фунт;Заметка\n61,4;70,9;81,0;утро\n1.234,5;1;1;x\n61,6;71;81,3;"a;b"'.encode(
                "cp1251"
            )
        ),
        "s8/narrow.csv": b"USD_RUB;EUR_RUB\n1;2\n",
    }
    for name, content in files.items():
        path = tmp_path / "landing zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "landing zone")


def test_missing_value_markers_match_reference():
    assert set(MISSING_MARKERS) == set(brute_force.MISSING_MARKERS)
