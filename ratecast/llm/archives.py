"""Convert directories of legacy ARC files to deduplicated WARC files, and read either format as a DataFrame.

Tasks stream whole files, holding one record in memory at a time. Only a digest index is shuffled, never the
payloads. Spark lists the directories and PyArrow opens the files, so both need access to the storage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, substr

from ratecast.llm import archive_records as records
from ratecast.llm.archive_records import Capture
from ratecast.llm.frames import materialize
from ratecast.session import get_parallelism
from ratecast.sources import folders
from ratecast.sources.raw_files import create_file, map_rows

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_COLUMNS = (
    "archive string, record_no bigint, record_id string, url string, date string, content_type string,"
    " http_head string, payload_bytes bigint, payload_digest string"
)


def read_arc(spark: SparkSession, folder: str, *, payloads: bool = False) -> DataFrame:
    """Recursively read the plain or gzipped ARC files in ``folder``, returning one row per capture.

    ``archive`` is the file's relative path and ``record_no`` is zero-based. ``record_id`` and ``date`` use WARC format,
    and ``payload_digest`` is an unprefixed base32 SHA-1. Set ``payloads`` to include the ``payload`` column. As usual
    in Spark, names starting with a dot or underscore are skipped. A corrupt file fails the job with an error naming it.
    """

    def read_partition(files: Iterable[dict]) -> Iterator[dict]:
        for file in files:
            with records.open_archive(file["path"]) as stream:
                for record_no, capture in enumerate(records.read_arc(stream)):
                    yield _capture_to_row(file["archive"], record_no, capture)

    schema = f"{_RECORD_COLUMNS}, version int, ip_address string{', payload binary' * payloads}"
    return map_rows(
        _repartition_by_file(_list_files(spark, folder)), read_partition, schema
    )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = False) -> DataFrame:
    """Read one row per WARC record in ``folder``, as in ``read_arc``, with ``record_type`` and ``refers_to`` columns.

    ``payload_bytes`` is the size of the payload stored in the record itself, so it is 0 for a revisit.
    """

    def read_partition(files: Iterable[dict]) -> Iterator[dict]:
        for file in files:
            with records.open_archive(file["path"]) as stream:
                for record_no, (fields, block) in enumerate(records.read_warc(stream)):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    head, payload = (
                        records.split_http(block) if is_http else (b"", block)
                    )
                    yield {
                        "archive": file["archive"],
                        "record_no": record_no,
                        "record_id": fields.get("warc-record-id"),
                        "url": fields.get("warc-target-uri"),
                        "date": fields.get("warc-date"),
                        "content_type": fields.get("content-type"),
                        "http_head": head.decode("latin-1"),
                        "payload_bytes": len(payload),
                        "payload_digest": fields.get(
                            "warc-payload-digest", ""
                        ).rpartition(":")[2]
                        or None,
                        "record_type": fields.get("warc-type"),
                        "refers_to": fields.get("warc-refers-to"),
                        "payload": payload,
                    }

    schema = f"{_RECORD_COLUMNS}, record_type string, refers_to string{', payload binary' * payloads}"
    return map_rows(
        _repartition_by_file(_list_files(spark, folder)), read_partition, schema
    )


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert each ARC file to WARC and return a manifest of ``archive``, ``warc_file``, ``captures`` and ``revisits``.

    ``a/b.arc.gz`` becomes ``a/b.arc.gz.warc.gz``, with a ``warcinfo`` record followed by the captures in source order.
    HTTP and DNS captures become ``response`` records, and all others become ``resource`` records. Payloads of at least
    ``min_revisit_bytes`` (including empty ones by default) are deduplicated: duplicates become ``revisit`` records that
    keep their HTTP status line and headers and refer to the original. The original is the capture with the lowest
    ``precedence``, an expression over the ``read_arc`` columns that defaults to the date. Nulls sort first, and ties
    are broken by file path and record number.

    Output is byte-for-byte deterministic, so the job is idempotent. Empty input produces an empty output directory.
    """
    index_df = materialize(read_arc(spark, arc_folder), "arc-index")
    eligible_df = index_df.where(col("payload_bytes") >= min_revisit_bytes)
    sort_key = col("date") if precedence is None else precedence
    first_capture = F.min(
        struct(
            sort_key.alias("order"), "archive", "record_no", "record_id", "url", "date"
        )
    )
    digest_groups_df = eligible_df.groupBy("payload_digest").agg(
        first_capture.alias("original"), count("*").alias("captures")
    )
    originals_df = materialize(
        digest_groups_df.where(col("captures") > 1), "arc-originals"
    )
    revisits_df = eligible_df.join(originals_df, "payload_digest").where(
        col("record_id") != col("original.record_id")
    )

    folders.make_dir(spark, warc_folder)
    output_dir = folders.qualify_path(spark, warc_folder)

    def convert_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for archive, archive_rows in groupby(rows, itemgetter("archive")):
            yield _convert_file(
                next(archive_rows)["path"],
                archive,
                archive_rows,
                output_dir,
                gzip_level,
            )

    # Each file's listing row has a null record_no, so it sorts first, followed by its revisits in record order.
    work_items_df = _list_files(spark, arc_folder).unionByName(
        revisits_df.select("archive", "record_no", "original"), True
    )
    sorted_df = _repartition_by_file(work_items_df).sortWithinPartitions(
        "archive", "record_no"
    )
    schema = "archive string, warc_file string, captures bigint, revisits bigint"
    return materialize(map_rows(sorted_df, convert_partition, schema), "warc-manifest")


def _capture_to_row(archive: str, record_no: int, capture: Capture) -> dict:
    return {
        **capture._asdict(),
        "archive": archive,
        "record_no": record_no,
        "record_id": records.record_id(archive, record_no, capture.url, capture.date),
        "http_head": capture.head.decode("latin-1"),
        "payload_bytes": len(capture.payload),
        "payload_digest": records.digest(capture.payload),
    }


def _convert_file(
    source_uri: str,
    archive: str,
    revisits: Iterator[dict],
    output_dir: str,
    gzip_level: int,
) -> dict:
    summary = {
        "archive": archive,
        "warc_file": f"{archive}.warc.gz",
        "captures": 0,
        "revisits": 0,
    }
    warcinfo_id = records.record_id(archive)
    next_revisit = next(revisits, None)
    with records.open_archive(source_uri) as arc, create_file(
        f"{output_dir}/{summary['warc_file']}"
    ) as warc:
        for record_no, capture in enumerate(records.read_arc(arc)):
            if record_no == 0:
                warc.write(
                    records.build_warc_member(
                        *_build_warcinfo(warcinfo_id, summary["warc_file"], capture),
                        gzip_level,
                    )
                )
            original = None
            if next_revisit and next_revisit["record_no"] == record_no:
                original, next_revisit = next_revisit["original"], next(revisits, None)
            fields = _build_warc_fields(
                _capture_to_row(archive, record_no, capture), warcinfo_id, original
            )
            warc.write(
                records.build_warc_member(
                    fields,
                    capture.head + (b"" if original else capture.payload),
                    gzip_level,
                )
            )
            summary["captures"] += 1
            summary["revisits"] += bool(original)
    return summary


def _build_warcinfo(
    warcinfo_id: str, name: str, first_capture: Capture
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warcinfo_id,
        "WARC-Date": first_capture.date,
        "WARC-Filename": name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    block = f"format: WARC File Format 1.1\r\ndescription: converted from ARC version {first_capture.version}\r\n"
    return fields, block.encode()


def _build_warc_fields(capture: dict, warcinfo_id: str, original: dict | None) -> dict:
    fields = {
        "WARC-Type": (
            "response"
            if re.match(r"https?:|dns:", capture["url"], re.IGNORECASE)
            else "resource"
        ),
        "WARC-Record-ID": capture["record_id"],
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-IP-Address": (
            None
            if capture["ip_address"] in ("-", "0", "0.0.0.0")
            else capture["ip_address"]
        ),
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        "Content-Type": (
            "application/http;msgtype=response"
            if capture["head"]
            else capture["content_type"]
        ),
    }
    if original:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return fields


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    relative_path = substr("path", lit(len(folders.qualify_path(spark, folder)) + 2))
    return files_df.select("path", relative_path.alias("archive"))


def _repartition_by_file(df: DataFrame) -> DataFrame:
    """Repartition by archive. Rows are tiny but represent whole files, so fix the count to prevent AQE coalescing."""
    return df.repartition(get_parallelism(df.sparkSession), "archive")
