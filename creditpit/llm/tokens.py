"""Token ids of whole texts, with each distinct piece of text encoded only once.

Encoders cut a text into pieces (a word with the space before it, a number, punctuation) and
encode each by itself. Texts are cut here at plain spaces and line ends between two
characters that aren't white space: no piece crosses those, so the ids of the parts, joined,
are the ids of the whole. Parts and words are remembered, which saves most of the work.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARK = "\x01"

#: A text with white space beside white space, or with control characters and rarer spaces, is
#: encoded whole.
UNSAFE = r"[ \n][ \n]|[\x00-\x09\x0b-\x1f\x7f-\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]"
#: Texts are encoded in groups of about so many bytes, which bounds the memory a task needs.
GROUP_BYTES = 8 << 20
#: A word of Latin letters, perhaps with the space before it, and the punctuation after it. The
#: two are separate pieces for every encoder here; an apostrophe isn't, as in "it's".
LATIN = "A-Za-zÀ-ÖØ-öø-įĴ-ňŊ-ɏ"
PLAIN = re.compile(rf"( ?[{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
#: Remembered parts, and words; beyond it the memory is emptied (about 150 bytes each).
REMEMBERED = 400_000


@dataclass
class Parts:
    """Texts as distinct parts: the parts, which of them follow each other, where each text's start, and
    which texts aren't cut."""

    distinct: list[str]
    which: np.ndarray
    cuts: np.ndarray
    whole: np.ndarray

    def each(self) -> Iterator[np.ndarray | None]:
        """The numbers of each text's parts; None for one that isn't cut."""
        for a, b, whole in zip(self.cuts[:-1], self.cuts[1:], self.whole):
            yield None if whole else self.which[a:b]


def spelled(part: str) -> str:
    """The text of a part: a space before it belongs to it, unless it starts a text or a line."""
    return part[1:] if part[:1] == MARK else part if part[:1] == "\n" else " " + part


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The values of some parts joined in order; ``flat`` has those of all parts, each from its start."""
    n = sizes[own]
    return flat[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without special tokens.

    A special token's spelling in a text becomes its id, or with ``plain`` the ids of ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = plain
        # Texts that hold a special token's spelling are left to the tokenizer as well.
        self._added = "|".join(re.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()) or r"\x00"
        self._parts: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        letters = re.findall(f"[{LATIN}]", "".join(map(chr, range(0x250))))
        self._spelling = {ord(c): self._spelled(c) for c in letters} | {32: self._spelled(" a")[:-1]}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null is an empty text."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
            yield from self._group(texts.slice(start, stop - start))
            start = stop

    def _group(self, texts: pa.Array) -> Iterator[np.ndarray]:
        parts = self.parts(texts)
        ids = [self.part_ids(part) for part in parts.distinct]
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        for k, own in enumerate(parts.each()):
            yield self.whole_ids(texts[k].as_py()) if own is None else gathered(flat, starts, sizes, own)

    def parts(self, texts: pa.Array) -> Parts:
        """Texts cut where no piece crosses; none may be null."""
        unsafe = pc.or_(pc.match_substring_regex(texts, UNSAFE), pc.match_substring_regex(texts, self._added, ignore_case=True))
        # A mark before the first part of a text tells it from parts with a space before them.
        marked = pc.binary_join_element_wise(MARK, pc.if_else(unsafe, "", texts), "")
        parts = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        coded = parts.flatten().dictionary_encode()
        return Parts(coded.dictionary.to_pylist(), coded.indices.to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py(),
                     unsafe.to_numpy(zero_copy_only=False))

    def whole_ids(self, text: str) -> np.ndarray:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4")

    def part_ids(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) > REMEMBERED:
                self._parts.clear()
            ids = self._parts[part] = self.new_part_ids(part)
        return ids

    def new_part_ids(self, part: str) -> bytes:
        """The ids of a part; only its words are remembered."""
        text = spelled(part)
        return self._part(text) if text else b""

    def _part(self, part: str) -> bytes:
        plain = PLAIN.fullmatch(part)
        if plain is None:
            return self._cut(part)
        word, rest = plain.groups()
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) > REMEMBERED:
                self._words.clear()
            ids = self._words[word] = self._ids(word.translate(self._spelling))
        if not rest:
            return ids
        if rest not in self._marks:
            self._marks[rest] = self._cut(rest)
        return ids + self._marks[rest]

    def _cut(self, part: str) -> bytes:
        """The ids of a part in which the encoder itself finds the pieces."""
        if self._whole.normalizer:
            part = self._whole.normalizer.normalize_str(part)
        return b"".join([self._ids(piece) for piece, _ in self._whole.pre_tokenizer.pre_tokenize_str(part)])

    def _ids(self, piece: str) -> bytes:
        return _packed([t.id for t in self._whole.model.tokenize(piece)])

    def _spelled(self, text: str) -> str:
        """How the encoder spells a single piece for its model."""
        if self._whole.normalizer:
            text = self._whole.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self._whole.pre_tokenizer.pre_tokenize_str(text))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The encoder of this process; tasks that follow each other in one worker share its memory."""
    return Encoder(path, plain)
