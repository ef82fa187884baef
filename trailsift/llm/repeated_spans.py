"""Deduplicate passages across a corpus using sliding windows of sentences.

Every span of a few consecutive sentences is hashed. A single shuffle of the hashes groups identical
spans across the corpus, and the sentences of all but the first occurrence are removed. Each task
first flags the duplicates within its own chunk of text, so a span that appears in every document
sends only one row per chunk to its shuffle partition, as with map-side aggregation.

See Raffel et al., "Exploring the limits of transfer learning with a unified text-to-text
transformer", JMLR 2020, section 2.2.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.llm.batches import ColumnData, lengths_to_offsets, map_chunks, map_texts
from trailsift.llm.corpus import (
    document_key,
    field,
    pack_columns,
    sanitize_text,
    unpack_columns,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*+\s+|[。！？\n][。！？\s]*""")
_CLAUSE_END = re.compile(r"[,;:]\s+")
_LONG_SENTENCE_CHARS = 150
_CHUNK_BYTES = 8 << 20
# Any odd number with well-mixed bits; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SpanRule:
    """Thresholds at which a span of sentences is too long to repeat by chance.

    A span qualifies with at least ``sentences`` sentences and ``min_chars`` characters, or with
    at least ``long_chars`` characters in any number of sentences.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 120

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.long_chars < 1:
            raise ValueError(f"a span must not be empty: {self}")

    def spans(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and stops of the shortest qualifying spans from and to each sentence.

        Any longer span is fully covered by the returned spans that it contains.
        """
        n = len(lengths)
        starts = np.append(np.arange(n), n - self._stops(lengths[::-1]))
        stops = np.append(self._stops(lengths), n - np.arange(n))
        in_bounds = (starts >= 0) & (stops <= n)
        return np.divmod(
            np.unique(starts[in_bounds] * (n + 1) + stops[in_bounds]), n + 1
        )

    def _stops(self, lengths: np.ndarray) -> np.ndarray:
        bounds = lengths_to_offsets(lengths)
        min_stops, long_stops = (
            bounds.searchsorted(bounds[:-1] + chars)
            for chars in (self.min_chars, self.long_chars)
        )
        return np.minimum(
            np.maximum(np.arange(len(lengths)) + self.sentences, min_stops), long_stops
        )


def drop_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the sentences of every span that satisfies ``rule`` and duplicates an earlier span.

    Spans are ordered by document ID, nulls last, and then by position. Rows with the same ID and
    text count as one document and get the same result. Sentences end at terminal punctuation or a
    line feed, and are compared after normalising case and whitespace. A sentence of over 150
    characters is split into clauses, since it could otherwise mask an entire duplicate passage.

    Adds ``n_removed_sentences``, ``n_removed_chars`` and ``removed``, the character ranges removed
    from the original text. A fully duplicated document is kept with empty text.
    """
    keyed_docs = pack_columns(docs, key=document_key(F.col(id_col), F.col(text_col)))
    text = sanitize_text(field(text_col))
    repeats = materialize(
        _find_repeated_spans(keyed_docs.select("key", text.alias("text")), rule)
    )
    schema = "text string, n_sentences bigint, removed array<struct<start: bigint, stop: bigint>>"
    edited = with_computed_columns(
        join_skewed(keyed_docs, repeats, ["key"], "left"),
        edit=map_texts(schema, _remove_spans_batch, text, F.col("repeats")),
    )
    n_chars = F.expr(
        "aggregate(edit.removed, 0L, (total, cut) -> total + cut.stop - cut.start)"
    )
    return unpack_columns(
        edited,
        **{text_col: F.col("edit.text")},
        n_removed_sentences=F.col("edit.n_sentences"),
        n_removed_chars=n_chars,
        removed=F.col("edit.removed"),
    )


def find_sentence_bounds(text: str) -> list[int]:
    """Return sentence start offsets and the final end offset. Sentences include trailing space."""
    bounds = [len(text) - len(text.lstrip())]
    bounds += (match.end() for match in _SENTENCE_END.finditer(text, bounds[0]))
    if bounds[-1] < len(text):
        bounds.append(len(text))
    long_sentences = [
        (a, b) for a, b in pairwise(bounds) if b - a > _LONG_SENTENCE_CHARS
    ]
    clause_ends = (
        match.end()
        for a, b in long_sentences
        for match in _CLAUSE_END.finditer(text, a, b)
    )
    return sorted({*bounds, *clause_ends})


def _find_repeated_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``repeats``, the spans that duplicate an earlier one, for each ``key`` that has any."""
    key_type = dict(texts.dtypes)["key"]
    schema = f"hash bigint, more_hash int, key {key_type}, first int, stop int, settled boolean"
    spans = map_chunks(texts, schema, partial(_hash_spans, rule), _CHUNK_BYTES)
    # Known duplicates need no further comparison, so salt them to spread them across tasks.
    salt = F.when(F.col("settled"), F.hash("key", "first"))
    hash_window = Window.partitionBy("hash", "more_hash", salt).orderBy("key", "first")
    return (
        spans.withColumn("turn", F.rank().over(hash_window))
        .filter("settled OR turn > 1")
        .groupBy("key")
        .agg(F.collect_set(F.array("first", "stop")).alias("repeats"))
    )


def _hash_spans(rule: SpanRule, _: int, chunk: pa.RecordBatch) -> Iterator[ColumnData]:
    """Yield a chunk's spans with 96-bit hashes; ``settled`` flags duplicates within the chunk."""
    row_by_key = {
        tuple(key.values()): row for row, key in enumerate(chunk["key"].to_pylist())
    }
    chunk = chunk.take([row for _, row in sorted(row_by_key.items())])
    digests, lengths, counts = bytearray(), [], []
    for text in chunk["text"].to_pylist():
        bounds = find_sentence_bounds(text)
        sentences = [
            " ".join(text[a:b].casefold().split()) for a, b in pairwise(bounds)
        ]
        digests += b"".join(
            [xxhash.xxh3_128_digest(sentence.encode()) for sentence in sentences]
        )
        lengths += map(len, sentences)
        counts.append(len(sentences))

    starts, stops = rule.spans(np.array(lengths, np.int64))
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    in_same_doc = doc_indices[starts] == doc_indices[stops - 1]
    starts = starts[in_same_doc]
    stops = stops[in_same_doc]
    hashes = _combine_sentence_hashes(
        np.frombuffer(digests, np.uint64).reshape(-1, 2), starts, stops
    )

    order = np.lexsort(hashes.T)
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
    doc_starts = lengths_to_offsets(counts)[doc_indices[starts]]
    yield {
        "hash": hashes[:, 0].astype(np.int64),
        "more_hash": (hashes[:, 1] >> 32).astype(np.int32),
        "key": chunk["key"].take(doc_indices[starts]),
        "first": starts - doc_starts,
        "stop": stops - doc_starts,
        "settled": is_duplicate,
    }


def _combine_sentence_hashes(
    digests: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Combine each span's sentence hashes into one order-sensitive hash."""
    hashes = digests[starts]
    for step in range(1, (stops - starts).max(initial=0)):
        active = np.flatnonzero(starts + step < stops)
        hashes[active] = (
            hashes[active] * np.uint64(_HASH_MULTIPLIER)
            + digests[starts[active] + step]
        )
    return hashes


def _remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> ColumnData:
    edits = [
        _remove_spans(text, spans) if spans else (text, 0, [])
        for text, spans in zip(texts.to_pylist(), repeats.to_pylist())
    ]
    return dict(zip(("text", "n_sentences", "removed"), zip(*edits)))


def _remove_spans(
    text: str, spans: list[list[int]]
) -> tuple[str, int, list[tuple[int, int]]]:
    """Return the text without ``spans``, the removed sentence count, and the removed ranges."""
    bounds = np.array(find_sentence_bounds(text))
    is_removed = np.zeros(len(bounds), bool)
    for first, stop in spans:
        is_removed[first:stop] = True
    edges = bounds[np.diff(is_removed, prepend=False)].tolist()

    fragments, removed_ranges, cursor = [], [], 0
    for start, stop in zip(edges[::2], edges[1::2]):
        content_end = start + len(text[start:stop].rstrip())
        if stop == len(text) or "\n" in text[content_end:stop]:
            # Remove the whitespace before the span rather than after it, to preserve line breaks.
            start = cursor + len(text[cursor:start].rstrip())
            stop = content_end if start else stop
        fragments.append(text[cursor:start])
        removed_ranges.append((start, stop))
        cursor = stop
    return "".join([*fragments, text[cursor:]]), int(is_removed.sum()), removed_ranges
