"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is sharded by document: a task converts every few megabytes of text into one row per term,
holding the term's positions in that shard. Building it requires no shuffle, and posting lists stay
bounded in size even for the most frequent word. A search reads only the posting lists of the query
terms, and routes each phrase only to the shards that contain its rarest term.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.llm.batches import (
    ColumnData,
    lengths_to_offsets,
    cut,
    map_chunks,
    split_words,
    iter_text_slices,
)
from trailsift.llm.corpus import ascii_lower, sanitize_text
from trailsift.operators.skew import join_skewed
from trailsift.settings import IntSetting
from trailsift.storage.scratch import materialize, new_scratch_path

# Bytes of text per shard. A larger document gets its own shard.
SHARD_BYTES = IntSetting("spark.trailsift.llm.shardBytes", 8 << 20)

# Number of phrases that one task looks up in a shard at a time.
MAX_BLOCK_PHRASES = IntSetting("spark.trailsift.llm.maxBlockPhrases", 100_000)

# Sentinel term for the row that lists a shard's documents. Its positions are their end offsets.
_DOCUMENT_BOUNDARY_TERM = ""
_GAP_DTYPE = "<u4"

# Batch sizes for reading a shard and emitting its rows, to keep intermediate copies small.
_POSTINGS_BATCH_BYTES = 256 << 10
_POSTINGS_BATCH_TERMS = 16_384


def tokenize_words(text: Column | str) -> Column:
    """Split a text into words using the same tokenization as the index."""
    return F.regexp_extract_all(
        ascii_lower(sanitize_text(text)), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Stored postings: ``shard``, ``term``, ``n_positions`` and ``gaps`` (position deltas)."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path: str | None = None,
    ) -> "PhraseIndex":
        """Index all words and write the index to a new directory at ``path`` or in scratch space.

        Each row is a separate document regardless of its ID, which may have any type or be null.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        schema = (
            "shard bigint, term string, n_positions bigint, gaps binary, "
            f"documents array<struct<id: {dict(texts.dtypes)['id']}, n_words: bigint>>"
        )
        path = path or new_scratch_path(spark)
        map_chunks(texts, schema, _index_shard, SHARD_BYTES.get(spark)).write.parquet(
            path
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's ``id``, ``n_words`` and location (``shard`` and ``slot``)."""
        boundary_rows = self.postings.filter(F.col("term") == _DOCUMENT_BOUNDARY_TERM)
        slots = boundary_rows.select(
            "shard", F.posexplode("documents").alias("slot", "document")
        )
        return slots.select("shard", "slot", "document.*")

    def find(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return :meth:`matches` with the document's ``id`` instead of ``shard`` and ``slot``."""
        matches = join_skewed(
            self.matches(phrases, slack), self.documents(), ["shard", "slot"]
        )
        return matches.select("id", "phrase_id", "start", "stop")

    def matches(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return all phrase matches as ``shard``, ``slot``, ``phrase_id``, ``start``, ``stop``.

        ``phrases`` has ``words``, as produced by :func:`tokenize_words`, and a ``phrase_id`` that
        need not be unique. A phrase matches where its words appear in order with at most ``slack``
        intervening words in total. Each start position yields one row, with the shortest matching
        range of word positions. Phrase rows are deduplicated, and an empty phrase never matches.
        """
        if slack < 0:
            raise ValueError(f"slack must not be negative, not {slack}")
        spark = phrases.sparkSession
        queries = phrases.filter(F.size("words") > 0).select("phrase_id", "words")
        queries = materialize(queries.distinct())
        n_blocks = max(1, ceil(queries.count() / MAX_BLOCK_PHRASES.get(spark)))
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("words"), F.lit(n_blocks))
        )

        query_term = F.explode(F.array_append("words", _DOCUMENT_BOUNDARY_TERM)).alias(
            "term"
        )
        terms = materialize(queries.select("block", query_term).distinct())
        term_postings = join_skewed(self.postings, terms, ["term"])
        probes = self._routed(queries, terms)

        def search(key: tuple, block_phrases: pa.Table, postings: pa.Table) -> pa.Table:
            return _search_shard(key[0].as_py(), block_phrases, postings, slack)

        id_type = dict(queries.dtypes)["phrase_id"]
        return (
            probes.groupBy("shard", "block")
            .cogroup(
                term_postings.select("shard", "block", "term", "gaps").groupBy(
                    "shard", "block"
                )
            )
            .applyInArrow(
                search,
                f"shard bigint, slot int, phrase_id {id_type}, start bigint, stop bigint",
            )
        )

    def _routed(self, phrases: DataFrame, terms: DataFrame) -> DataFrame:
        """Replicate each phrase to every shard containing its rarest term by corpus frequency."""
        shard_terms = join_skewed(self.postings, terms.select("term"), ["term"], "semi")
        shard_terms = materialize(shard_terms.select("shard", "term", "n_positions"))
        frequencies = shard_terms.groupBy("term").agg(
            F.sum("n_positions").alias("frequency")
        )
        phrase_terms = phrases.withColumn("term", F.explode(F.array_distinct("words")))
        rarest_terms = (
            join_skewed(phrase_terms, frequencies, ["term"], "left")
            .groupBy("phrase_id", "words", "block")
            .agg(F.min_by("term", F.coalesce("frequency", F.lit(0))).alias("term"))
        )
        routed = join_skewed(shard_terms, materialize(rarest_terms), ["term"])
        return routed.select("shard", "block", "phrase_id", "words")


def intersect_postings(
    postings: Sequence[np.ndarray], slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a phrase's match starts and stops, given each word's sorted, non-empty posting list.

    Candidate starts come from the shortest list, shifted back by its word's offset. They are then
    filtered by binary search in the other lists, shortest first, so frequent words add little cost.
    """
    rarest, *others = sorted(
        range(len(postings)), key=lambda offset: len(postings[offset])
    )
    starts = np.unique(postings[rarest][:, None] - rarest - np.arange(slack + 1))
    for offset in others:
        starts = starts[
            _find_next_positions(postings[offset], starts + offset)
            <= starts + offset + slack
        ]
        if not len(starts):
            break
    if not slack:
        return starts, starts + len(postings)
    stops = starts = starts[_find_next_positions(postings[0], starts) == starts]
    for positions in postings:
        stops = _find_next_positions(positions, stops) + 1
    within_slack = stops - starts <= len(postings) + slack
    return starts[within_slack], stops[within_slack]


def _find_next_positions(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first position at or after each target, or a sentinel larger than any position."""
    next_positions = positions.take(positions.searchsorted(targets), mode="clip")
    return np.where(next_positions >= targets, next_positions, 1 << 62)


def _build_inverted_index(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, concatenated posting lists, list offsets, and word count of each text."""
    vocabularies, codes, lengths = [], [], []
    for rows in iter_text_slices(texts, _POSTINGS_BATCH_BYTES):
        words = split_words(texts[rows])
        vocabularies.append(words.vocabulary)
        codes.append(words.codes)
        lengths.append(np.diff(words.text_bounds))
    vocab_offsets = lengths_to_offsets([len(vocabulary) for vocabulary in vocabularies])
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_ids = merged.indices.to_numpy()
    starts = lengths_to_offsets([len(batch) for batch in codes])
    # Sorting term and position packed into one integer is much faster than a stable sort by term.
    entries = np.arange(starts[-1])
    for vocab_offset, start, batch in zip(vocab_offsets, starts, codes):
        entries[start : start + len(batch)] |= (
            term_ids[vocab_offset + batch].astype(np.int64) << 32
        )
    entries.sort()
    bounds = entries.searchsorted(np.arange(len(merged.dictionary) + 1) << 32)
    return (
        merged.dictionary,
        entries.astype(_GAP_DTYPE),
        bounds,
        np.concatenate(lengths),
    )


def _index_shard(number: int, texts: pa.RecordBatch) -> Iterator[ColumnData]:
    shard = TaskContext.get().partitionId() << 32 | number
    terms, positions, bounds, lengths = _build_inverted_index(texts["text"])
    gaps = positions - np.roll(positions, 1)
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    for start in range(0, len(terms), _POSTINGS_BATCH_TERMS):
        offsets = bounds[start : start + _POSTINGS_BATCH_TERMS + 1]
        yield {
            "shard": np.full(len(offsets) - 1, shard),
            "term": terms[start : start + _POSTINGS_BATCH_TERMS],
            "n_positions": np.diff(offsets),
            "gaps": cut(
                gaps[offsets[0] : offsets[-1]], (offsets - offsets[0]) * gaps.itemsize
            ),
            "documents": pa.nulls(len(offsets) - 1),
        }
    documents = pa.StructArray.from_arrays([texts["id"], lengths], ["id", "n_words"])
    yield {
        "shard": [shard],
        "term": [_DOCUMENT_BOUNDARY_TERM],
        "n_positions": [len(lengths)],
        "gaps": [lengths.astype(_GAP_DTYPE).tobytes()],
        "documents": pa.ListArray.from_arrays([0, len(lengths)], documents),
    }


def _search_shard(
    shard: int, phrases: pa.Table, postings: pa.Table, slack: int
) -> pa.Table:
    gaps = dict(zip(postings["term"].to_pylist(), postings["gaps"].to_pylist()))

    @cache
    def decode_positions(term: str) -> np.ndarray:
        return np.frombuffer(gaps[term], _GAP_DTYPE).cumsum(dtype=np.int64)

    doc_bounds = lengths_to_offsets(
        np.frombuffer(gaps.pop(_DOCUMENT_BOUNDARY_TERM), _GAP_DTYPE)
    )
    hits = [np.empty((3, 0), np.int64)]
    for row, words in enumerate(phrases["words"].to_pylist()):
        if all(word in gaps for word in words):
            starts, stops = intersect_postings(
                [decode_positions(word) for word in words], slack
            )
            hits.append(np.stack((np.full_like(starts, row), starts, stops)))
    rows, starts, stops = np.concatenate(hits, axis=1)
    slots = doc_bounds.searchsorted(starts, side="right") - 1
    matches = {
        "shard": np.full_like(rows, shard),
        "slot": slots.astype(np.int32),
        "phrase_id": phrases["phrase_id"].take(rows),
        "start": starts - doc_bounds[slots],
        "stop": stops - doc_bounds[slots],
    }
    return pa.table(matches).filter(stops <= doc_bounds[slots + 1])
