"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalisation records the source offset of each byte. The sentencepiece library then only has to
segment the distinct words of a batch, and the piece boundaries are mapped back to the original
bytes through that alignment. The token IDs match the library's own, and no shuffle is needed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailsift.frames import with_computed_columns
from trailsift.llm.batches import ColumnData, lengths_to_offsets, cut, map_texts
from trailsift.llm.corpus import field, pack_columns, sanitize_text, unpack_columns
from trailsift.llm.normalizer import SPACE_MARK, Normalizer

# Protobuf field numbers and enum values in a SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_USER_DEFINED, _BYTE = 4, 6
_ALGORITHM, _SPACE_IS_SUFFIX = 3, 24
_BPE = 2
_CHARACTER_MAP, _ADDS_SPACE, _TRIMS_SPACES, _MARKS_SPACES = 2, 3, 4, 5

# Appending this to a model clears its character map and disables the three whitespace flags.
_NO_NORMALIZATION = bytes.fromhex("1a08 1200 1800 2000 2800")


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """Add each text's ``token_ids``, without BOS and EOS tokens, and their ``byte_offsets``.

    Piece i covers the UTF-8 bytes from ``byte_offsets[i]`` up to ``byte_offsets[i + 1]``. If one
    character produces several pieces, the last covers its bytes and the others have empty ranges.
    An empty text has no pieces. ``with_decoded`` also adds ``decoded``, the text decoded from the
    IDs, in the same pass. ``model_path`` is a local file on the machine that submits the job.
    """
    output_types = {"token_ids": "array<int>", "byte_offsets": "array<int>"}
    output_types |= {"decoded": "string"} if with_decoded else {}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    encode = partial(
        PieceModel(Path(model_path).read_bytes()).encode, with_decoded=with_decoded
    )
    encoded = with_computed_columns(
        pack_columns(docs),
        encoded=map_texts(schema, encode, sanitize_text(field(text_col))),
    )
    return unpack_columns(
        encoded, **{name: F.col("encoded")[name] for name in output_types}
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each list of token IDs.

    A null list is treated as empty. Null and out-of-vocabulary IDs decode as the unknown piece.
    """
    decoder = SentencePieceProcessor(model_file=model_path)
    max_id = decoder.vocab_size() - 1
    unk_id = decoder.unk_id()

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(decoder, id_lists)

    ids = F.transform(
        ids_col, lambda i: F.when(i.between(0, max_id), i).otherwise(unk_id)
    )
    return df.withColumn(
        "decoded", decode(F.coalesce(ids, F.array()).cast("array<int>"))
    )


class PieceModel:
    """A SentencePiece model with separate normalisation and segmentation steps."""

    def __init__(self, model_proto: bytes) -> None:
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        entries = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        pieces = [(entry[_PIECE_TEXT], entry.get(_PIECE_KIND)) for entry in entries]
        self.normalizer = Normalizer(
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            symbols=[text for text, kind in pieces if kind == _USER_DEFINED],
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
            trims_spaces=bool(normalizer_spec.get(_TRIMS_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(_MARKS_SPACES, True)),
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._piece_bytes = np.array(
            [1 if kind == _BYTE else len(text) for text, kind in pieces]
        )
        # If no piece crosses a word boundary, no merge does, so words can be encoded independently.
        vocabulary = {text for text, _ in pieces}
        word_boundary = re.compile(b"(?s).(?<!%b)%b" % (SPACE_MARK, SPACE_MARK))
        self._has_words = (
            trainer_spec.get(_ALGORITHM) == _BPE
            and SPACE_MARK in vocabulary
            and not any(map(word_boundary.search, vocabulary))
        )

    def encode(self, texts: pa.Array, with_decoded: bool = False) -> ColumnData:
        """Encode a non-empty batch of texts into the columns that :func:`encode_pieces` adds."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized_texts, alignments = zip(*map(self.normalizer.normalize, raw_texts))
        text_bounds = lengths_to_offsets([len(text) for text in normalized_texts])
        ids, piece_bounds = self._segment(b"".join(normalized_texts), text_bounds)

        list_offsets = piece_bounds.searchsorted(text_bounds)
        byte_offsets = [
            alignment[piece_bounds[start : stop + 1] - piece_bounds[start]]
            for alignment, (start, stop) in zip(
                alignments, pairwise(list_offsets.tolist())
            )
        ]
        columns = {
            "token_ids": pa.ListArray.from_arrays(list_offsets, ids),
            "byte_offsets": pa.ListArray.from_arrays(
                list_offsets + np.arange(len(list_offsets)),
                np.concatenate(byte_offsets),
            ),
        }
        if with_decoded:
            columns["decoded"] = _decode_batch(self._decoder, columns["token_ids"])
        return columns

    def _segment(
        self, normalized: bytes, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated normalised texts and return the piece IDs and their byte offsets."""
        is_boundary = np.zeros(len(normalized) + 1, bool)
        if self._has_words:
            data = np.frombuffer(normalized, np.uint8)
            mark_size = len(SPACE_MARK)
            marks = np.flatnonzero(data == SPACE_MARK[0])
            marks = marks[
                (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
            ]
            is_boundary[marks[np.diff(marks, prepend=0) != mark_size]] = True
            is_boundary[marks[:1]] = True
        is_boundary[text_bounds] = True
        words = cut(normalized, np.flatnonzero(is_boundary)).dictionary_encode()

        distinct_words = words.dictionary.to_pylist()
        ids = pa.array(
            self._segmenter.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        sizes = self._piece_bytes[flat_ids]
        # The unknown piece can represent any text, so its size must come from the word itself.
        unk_positions = np.flatnonzero(flat_ids == self._segmenter.unk_id())
        for word in np.unique(offsets.searchsorted(unk_positions, side="right") - 1):
            pieces = self._segmenter.encode_as_pieces(distinct_words[word].decode())
            sizes[offsets[word] : offsets[word + 1]] = [
                len(piece.encode()) for piece in pieces
            ]

        indices_by_word = pa.ListArray.from_arrays(offsets, np.arange(len(flat_ids)))
        piece_indices = indices_by_word.take(words.indices).flatten().to_numpy()
        return flat_ids[piece_indices], lengths_to_offsets(sizes[piece_indices])


def _decode_batch(decoder: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [decoder.decode(ids[a:b]) for a, b in pairwise(offsets)], pa.string()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
