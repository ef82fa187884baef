"""SentencePiece text normalisation with byte offset mapping to the original text.

A model's rewrite rules are compiled into a double-array trie over UTF-8 bytes, followed by their
replacements. At each position in the text, the rule with the longest matching prefix applies.

See Kudo and Richardson, "SentencePiece: a simple and language independent subword tokenizer and
detokenizer for neural text processing", EMNLP 2018.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()

# Maps each match's start offset to its (end offset, replacement).
_Rewrites = dict[int, tuple[int, bytes]]


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. ``symbols`` are exempt from the rewrite rules."""

    character_map: bytes = b""
    symbols: Sequence[bytes] = ()
    adds_space: bool = True
    space_is_suffix: bool = False
    trims_spaces: bool = True
    marks_spaces: bool = True

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in ``text``, plus the end offset.

        All bytes produced by the same character or rule match map to its start offset.
        """
        rewrites, start = self._longest_matches(text), 0
        while self.trims_spaces:
            stop, replacement = rewrites.get(
                start, (start + 1, text[start : start + 1])
            )
            if replacement != b" ":
                break
            start = stop
        if start == len(text):
            return b"", np.array([start], np.int32)

        normalized, offsets = _apply_rewrites(text, start, rewrites)
        if self.trims_spaces:
            normalized, offsets = _collapse_spaces(normalized, offsets)
        offsets = np.append(offsets, np.int32(len(text)))
        if self.adds_space and not self.space_is_suffix:
            normalized = b" " + normalized
            offsets = np.append(np.int32(start), offsets)

        space = SPACE_MARK if self.marks_spaces else b" "
        is_space = np.frombuffer(normalized + b".", np.uint8) == ord(" ")
        offsets = offsets.repeat(1 + is_space * (len(space) - 1))
        normalized = normalized.replace(b" ", space)
        size = len(normalized)
        while self.trims_spaces and normalized.endswith(space, 0, size):
            size -= len(space)
        normalized = normalized[:size]
        offsets = offsets[: size + 1]
        if self.adds_space and self.space_is_suffix:
            normalized = normalized + space
            offsets = np.pad(offsets, (0, len(space)), "edge")
        return normalized, offsets

    def _longest_matches(self, text: bytes) -> _Rewrites:
        rewrites = self._walk_trie(text) if self.character_map else {}
        if self.symbols:
            symbol_pattern = b"|".join(
                map(re.escape, sorted(self.symbols, key=len, reverse=True))
            )
            matches = re.finditer(b"(?=(%b))" % symbol_pattern, text)
            rewrites |= {match.start(): (match.end(1), match[1]) for match in matches}
        return rewrites

    def _walk_trie(self, text: bytes) -> _Rewrites:
        """Traverse the trie from all character offsets at once, one byte per iteration."""
        trie_size = int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(self.character_map, "<u4", trie_size // 4, offset=4)
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(data >> 6 != 2)
        nodes = np.repeat(_decode_child_offsets(units[:1]), len(starts))
        matches, depth = {}, 0
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            has_transition = units.take(nodes, mode="clip") & 0x800000FF == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = units[nodes] & 0x100 != 0
            nodes = nodes ^ _decode_child_offsets(units[nodes])
            replacement_offsets = (
                4 + trie_size + (units[nodes[is_terminal]] & 0x7FFFFFFF)
            )
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist()
            ):
                replacement = self.character_map[
                    offset : self.character_map.index(0, offset)
                ]
                matches[start] = (start + depth, replacement)
            has_more = starts + depth < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return matches


def _decode_child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode each trie node's child offset: a 22-bit value, multiplied by 256 if bit 9 is set."""
    return units >> 10 << ((units & 0x200) >> 6)


def _apply_rewrites(
    text: bytes, position: int, rewrites: _Rewrites
) -> tuple[bytes, np.ndarray]:
    """Apply rewrites from ``position`` onwards, skipping any that overlap one already applied."""
    is_char_start = np.frombuffer(text, np.uint8) >> 6 != 2
    char_offsets = np.maximum.accumulate(
        np.arange(len(text), dtype=np.int32) * is_char_start
    )
    chunks, offsets = [], []
    for start, (stop, replacement) in sorted(rewrites.items()):
        if start >= position:
            chunks += text[position:start], replacement
            offsets += char_offsets[position:start], np.full(
                len(replacement), start, np.int32
            )
            position = stop
    return b"".join([*chunks, text[position:]]), np.concatenate(
        [*offsets, char_offsets[position:]]
    )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Remove leading and repeated spaces, except in the middle of a replacement."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == ord(" ")
    after_space = np.append(True, is_space)[:-1]
    inside_replacement = (
        np.maximum.accumulate(np.where(is_space, -1, offsets)) == offsets
    )
    keep_mask = ~(is_space & after_space) | inside_replacement
    return data[keep_mask].tobytes(), offsets[keep_mask]
