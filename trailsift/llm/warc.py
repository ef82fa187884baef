"""Read and write web pages as WARC archives.

Tasks stream archives one record at a time through PyArrow file systems, so the directory must be
on storage shared by all executors. Unsegmented records are decoded without a shuffle. Only
segmented records are shuffled for reassembly, since their segments may be in any file and order.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailsift.frames import with_computed_columns
from trailsift.llm.batches import CHUNK_BYTES
from trailsift.llm.corpus import sanitize_text
from trailsift.llm.warc_format import (
    FormatError,
    encode_chunked,
    compute_payload_digest,
    extract_http_payload,
    parse_int_header,
    read_records,
    serialize_record,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage import files
from trailsift.storage.scratch import materialize

_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, date string, "
    "refers_to string, payload binary, payload_bytes bigint, payload_digest string, problem string"
)
_SEGMENTS_SCHEMA = (
    "origin_id string, number bigint, total_bytes bigint, "
    "headers array<array<string>>, block binary"
)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_Row = dict[str, object]


@dataclass(frozen=True)
class WriteOptions:
    """WARC writer options: maximum segment size, maximum HTTP chunk size and gzip level."""

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    compression: int = 1

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ValueError(f"segments and chunks must not be empty: {self}")


def write_archives(
    pages: DataFrame,
    path: str,
    options: WriteOptions = WriteOptions(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ID and
    then URL is written as a response, and the rest as revisits that refer to it. Null IDs sort
    last, and a null URL is written as ``about:blank``. Duplicate rows produce duplicate records.

    Return one row per output file, with columns ``file`` and ``n_pages``.
    """
    fs, output_dir = files.resolve_path(pages.sparkSession, path)
    if fs.exists(output_dir):
        raise FileExistsError(
            f"{path} exists; archives are only written to a new folder"
        )
    fs.mkdirs(output_dir)
    output_uri = fs.makeQualified(output_dir).toUri().toASCIIString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    page = F.struct(
        F.col(id_col).isNull().alias("no_id"),
        F.col(id_col).alias("id"),
        sanitize_text(F.coalesce(url_col, F.lit("about:blank"))).alias("url"),
    )
    rows = pages.select(
        page.alias("page"), sanitize_text(html_col).cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256, because payloads with colliding SHA-1 digests exist on the web.
    rows = rows.withColumn("hash", F.unhex(F.sha2("payload", 256)))
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(F.min("page").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    rows = join_skewed(rows, materialize(originals), ["hash"], "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _iter_rows(batches)
        if first := next(captures, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_pages = _write_file(
                output_uri, filename, chain([first], captures), options, date
            )
            yield pa.record_batch({"file": [filename], "n_pages": [n_pages]})

    captures = rows.select("page", "original", "payload")
    return materialize(
        captures.mapInArrow(write_partition, "file string, n_pages bigint")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to``,
    ``payload``, ``payload_bytes``, ``payload_digest`` and ``problem``. A record's segments are
    deduplicated and reassembled into one row. A revisit has a digest but no payload.

    A record with missing segments, a length mismatch, malformed chunks or a digest mismatch has
    ``problem`` set and no payload. A corrupt file yields the records before the corruption, plus
    one row with only ``problem`` set.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris = reader.load(path).select(F.col("_metadata.file_path").alias("uri"))
    unsegmented = _flat_map(uris, _read_unsegmented_records, _RECORDS_SCHEMA)
    reassembled = _reassemble_segments(
        _flat_map(uris, _read_segments, _SEGMENTS_SCHEMA)
    )
    return unsegmented.unionByName(
        _flat_map(reassembled, _decode_reassembled_record, _RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and ``original_page_id`` from the referenced response.

    ``records`` is read twice, so materialize it first, dropping ``payload`` if it is not needed.
    ``problem`` is set on revisits whose response is missing or corrupt.
    """
    payload_cols = [
        name for name in ("payload", "payload_bytes") if name in records.columns
    ]
    responses = (
        records.where(
            "record_type != 'revisit' AND problem IS NULL AND record_id IS NOT NULL"
        )
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.min(F.struct("page_id", *payload_cols)).alias("response"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn("target", F.col("refers_to"))
    lookup_error = F.when(F.col("response").isNull(), "response not found")
    resolved = join_skewed(revisits, responses, ["target"], "left").withColumns(
        {name: F.col("response")[name] for name in payload_cols}
        | {
            "original_page_id": F.col("response.page_id"),
            "problem": F.coalesce("problem", lookup_error),
        }
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "original_page_id", F.lit(None).cast("string")
    )
    return non_revisits.unionByName(resolved.select(non_revisits.columns))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return ``origin_id``, ``headers``, the merged ``block`` and any ``problem`` per record."""
    segment = F.struct("number", "total_bytes", "headers", "block")
    records = segments.groupBy("origin_id").agg(
        F.sort_array(F.collect_set(segment)).alias("parts")
    )
    # The casts are lossless. Joining strings takes one pass, unlike repeated concatenation.
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    total_bytes = F.element_at("parts", -1)["total_bytes"]
    is_contiguous = F.col("parts.number") == F.sequence(
        F.lit(1).cast("bigint"), F.size("parts")
    )
    problem = (
        F.when(
            F.size(F.array_distinct("parts.number")) < F.size("parts"),
            "conflicting segments",
        )
        .when(~is_contiguous | total_bytes.isNull(), "missing segments")
        .when(total_bytes != F.length("block"), "wrong total length")
    )
    headers = F.col("parts")[0]["headers"]
    return with_computed_columns(records, block=block).select(
        "origin_id", headers.alias("headers"), "block", problem.alias("problem")
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[_Row]], schema: str
) -> DataFrame:
    """Call ``func(**row)`` for each row and emit the rows it yields in size-bounded batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for output_row in chain.from_iterable(
            func(**row) for row in _iter_rows(batches)
        ):
            buffer.append(output_row)
            buffer_bytes += 1024 + len(
                output_row.get("payload") or output_row.get("block") or b""
            )
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_Row]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            yield from batch[offset : offset + 256].to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(
    output_uri: str,
    filename: str,
    pages: Iterable[_Row],
    options: WriteOptions,
    date: str,
) -> int:
    """Write to a hidden temporary file and rename it, so failed or duplicate tasks are safe."""
    fs, output_dir = _resolve_filesystem(output_uri)
    temp_path = f"{output_dir}/_draft-{uuid4().hex}"
    n_pages = 0
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for n_pages, page in enumerate(pages, 1):
            for record in _build_page_records(options, date, **page):
                stream.write(gzip.compress(record, options.compression, mtime=0))
    fs.move(temp_path, f"{output_dir}/{filename}")
    return n_pages


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _build_page_records(
    options: WriteOptions, date: str, page: _Row, original: _Row | None, payload: bytes
) -> Iterator[bytes]:
    """Yield either a revisit record, or a response record followed by any continuation records."""
    digest = compute_payload_digest(payload)
    record_id = _make_record_id(page["id"], page["url"], digest)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original not in (None, page):
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", _REVISIT_PROFILE_URI
        headers["WARC-Refers-To"] = _make_record_id(
            original["id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        yield serialize_record(headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(payload, options.chunk_bytes)
    segment_bytes = options.segment_bytes
    for segment_number, offset in enumerate(range(0, len(block), segment_bytes), 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(record_id, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if offset + segment_bytes >= len(block) else None
                ),
            }
        headers["WARC-Segment-Number"] = (
            segment_number if len(block) > segment_bytes else None
        )
        yield serialize_record(headers, block[offset : offset + segment_bytes])


def _scan(uri: str) -> Iterator[_Row]:
    """Yield a file's raw records, ending with a ``problem`` row if the file is corrupt."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
        try:
            for headers, block in read_records(stream):
                yield {
                    "number": parse_int_header(headers, "warc-segment-number"),
                    "total_bytes": parse_int_header(
                        headers, "warc-segment-total-length"
                    ),
                    "headers": headers,
                    "block": block,
                }
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"number": None, "problem": f"damaged file {uri}: {error}"}


def _read_unsegmented_records(uri: str) -> Iterator[_Row]:
    for record in _scan(uri):
        if "problem" in record:
            yield record
        elif record["number"] is None:
            yield _decode_record(record["headers"], record["block"])


def _read_segments(uri: str) -> Iterator[_Row]:
    for record in _scan(uri):
        if record["number"] is not None:
            headers = record["headers"]
            origin_id = headers.get("warc-segment-origin-id") or headers.get(
                "warc-record-id", uri
            )
            header_pairs = list(headers.items()) if record["number"] == 1 else []
            yield record | {"origin_id": origin_id, "headers": header_pairs}


def _decode_reassembled_record(
    origin_id: str, headers: list[list[str]], block: bytes, problem: str | None
) -> Iterator[_Row]:
    yield _decode_record({"warc-record-id": origin_id, **dict(headers)}, block, problem)


def _decode_record(
    headers: dict[str, str], block: bytes, problem: str | None = None
) -> _Row:
    """Convert a complete record to a row, extracting its payload and verifying the digest."""
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": headers.get("page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
    }
    digest_match = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )
    if problem:
        return row | {"problem": problem}
    if row["record_type"] == "revisit":
        return row | {"payload_digest": digest_match and digest_match[1]}
    try:
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except FormatError as error:
        return row | {"problem": str(error)}
    digest = compute_payload_digest(payload)
    if digest_match and digest_match[1] != digest:
        return row | {"problem": "wrong payload digest"}
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
