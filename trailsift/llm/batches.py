"""Helpers for running NumPy code over text in Arrow batches of a few megabytes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is roughly 20 times the size of the text chunk it is processing.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnData = Mapping[str, object]

# Translation table that lowercases word bytes and maps all other bytes to zero.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of multiple texts, concatenated in order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    byte_starts: np.ndarray  # byte offset of each word in the concatenated texts
    text_bounds: (
        np.ndarray
    )  # word offset of each text, followed by the total word count


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and both the executor and its Python worker hold off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(CHUNK_BYTES))


def map_texts(
    schema: str, func: Callable[..., ColumnData], text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to Arrow arrays of ``text`` and ``extra_cols``, returning a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_slices(batch.field(0), CHUNK_BYTES):
                columns = func(*batch[chunk].flatten())
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()
        _release_memory()

    return process_batches(F.struct(text, *extra_cols))


def map_chunks(
    df: DataFrame,
    schema: str,
    func: Callable[[int, pa.RecordBatch], Iterable[ColumnData]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, passing the chunk's index within its partition.

    Each chunk holds about ``chunk_bytes`` of the ``text`` column. Individual texts are never split.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(_rechunk_batches(batches, chunk_bytes)):
            for columns in func(chunk_index, chunk):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(values), lengths_to_offsets([len(value) for value in values])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def cut(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the byte ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on non-alphanumeric ASCII characters and lowercase the ASCII letters."""
    data, offsets = concat_utf8(texts)
    normalized = np.frombuffer(data.translate(_WORD_BYTES) + b"\0", np.uint8)
    is_word_byte = normalized != 0
    is_word_start = is_word_byte & ~np.roll(is_word_byte, 1)
    is_word_start[offsets] = is_word_byte[offsets]
    word_bytes = normalized[is_word_byte]
    byte_starts = np.flatnonzero(is_word_start)
    words = cut(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        byte_starts,
        np.searchsorted(byte_starts, offsets),
    )


def _release_memory() -> None:
    """Release unused memory, since a reused worker would otherwise retain its peak while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts that start within the same ``chunk_bytes`` window."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and coalesce small ones into chunks of roughly ``chunk_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], chunk_bytes):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if 2 * buffered_bytes >= chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
