"""Find the maximal scoring segments of texts, given a score for every word.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailsift.llm.batches import (
    ColumnData,
    lengths_to_offsets,
    concat_utf8,
    split_words,
)

SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<start: bigint, stop: bigint, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` scores of ``words``; ``others`` is the score of out-of-vocabulary words."""

    words: Sequence[str] = ()
    log_odds: Sequence[float] = ()
    others: float = 0.0

    def segments(self, texts: pa.Array) -> ColumnData:
        """Return each text's word count and its maximal scoring segments as character ranges."""
        normalized = _normalize_texts(texts)
        words = split_words(normalized)
        lexicon_indices = pc.index_in(
            words.vocabulary, pa.array(self.words, pa.string())
        )
        score_table = np.append(self.log_odds, self.others)
        scores = score_table[lexicon_indices.fill_null(-1).to_numpy()][words.codes]

        spans_by_text = [
            [
                (start + a, stop + a, total)
                for start, stop, total in find_maximal_segments(scores[a:b])
            ]
            for a, b in pairwise(words.text_bounds.tolist())
        ]
        counts = [len(spans) for spans in spans_by_text]
        flat_spans = np.array(
            [span for spans in spans_by_text for span in spans]
        ).reshape(-1, 3)
        first_words = flat_spans[:, 0].astype(int)
        last_words = flat_spans[:, 1].astype(int) - 1
        last_word_sizes = pc.binary_length(words.vocabulary).to_numpy()[
            words.codes[last_words]
        ]

        data, text_bounds = concat_utf8(normalized)
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        starts, stops, text_starts = (
            byte_offsets - continuation_bytes.searchsorted(byte_offsets)
            for byte_offsets in (
                words.byte_starts[first_words],
                words.byte_starts[last_words] + last_word_sizes,
                np.repeat(text_bounds[:-1], counts),
            )
        )
        segments = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts, flat_spans[:, 2]],
            ["start", "stop", "log_odds"],
        )
        return {
            "n_words": np.diff(words.text_bounds),
            "segments": pa.ListArray.from_arrays(lengths_to_offsets(counts), segments),
        }


def lexicon_words(texts: pa.Array) -> ColumnData:
    """Tokenize each text into lexicon ``words``: lowercased runs of letters and digits."""
    words = split_words(_normalize_texts(texts))
    tokens = words.vocabulary.take(words.codes)
    return {"words": pa.ListArray.from_arrays(words.text_bounds, tokens)}


class _Candidate(NamedTuple):
    first: int
    stop: int
    before: float  # prefix sums before and after the segment
    after: float
    lower: (
        int  # index of the nearest preceding candidate with a lower starting prefix sum
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, stop and total score of every maximal scoring segment.

    These are the highest-scoring segment and, recursively, those to its left and right. Ties go to
    the shorter segment. A single pass over the positive scores finds them all.
    """
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    prefix_sums = np.concatenate(([0], scores.cumsum()))
    candidates: list[_Candidate] = []
    start_sums = prefix_sums[positive_idx].tolist()
    end_sums = prefix_sums[positive_idx + 1].tolist()
    for pos, start_sum, end_sum in zip(positive_idx.tolist(), start_sums, end_sums):
        start, prev_idx = pos, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.before < start_sum:
                if prev.after >= end_sum:
                    break
                start, start_sum = prev.first, prev.before
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, pos + 1, start_sum, end_sum, prev_idx))
    return [
        (start, stop, end_sum - start_sum)
        for start, stop, start_sum, end_sum, _ in candidates
    ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, keeping character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
