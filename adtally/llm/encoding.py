"""Token ids and counts of many texts, encoding each recurring part of a text only once per worker.

Neither tokenizer handled here ever joins characters across the boundary
between a non-space and a following space, so a text can be cut there and its
parts encoded one by one.  A worker remembers the parts it has met, up to a
fixed number; most words of a corpus are then looked up instead of encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Parts remembered per worker process, about 250 bytes each.
REMEMBERED = 200_000
# Characters of texts cut into parts at once; a part takes about ten times its own size.
SLICE = 1_000_000


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about SLICE characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Remembering:
    """Encodes the parts of texts in batches and remembers their values."""

    def __init__(self):
        self.seen: dict = {}

    def values_of(self, texts: list[list[str]]) -> list[list]:
        seen = self.seen
        new = list({part for parts in texts for part in parts if part not in seen})
        fresh = dict(zip(new, self.encode_parts(new), strict=True))
        room = REMEMBERED - len(seen)
        if len(fresh) <= room:
            seen.update(fresh)
            return [[seen[part] for part in parts] for parts in texts]
        values = [[seen[part] if part in seen else fresh[part] for part in parts] for parts in texts]
        seen.update((part, fresh[part]) for part in new[:room])
        return values


class ByteLevelIds(_Remembering):
    """Ids of a byte-level BPE tokenizer file, as little-endian unsigned 32-bit integers.

    The file's vocabulary is merged by `tiktoken`, which gives the same ids as
    the `tokenizers` library many times faster.  Special tokens spelled out in
    a text become their ids, the library's default.
    """

    # The usual split of byte-level BPE into contractions, words, numbers, signs and white space.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    PART_START = re.compile(r" (?=\S)")
    SPACE_RUN = re.compile(r" \s")

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # The vocabulary spells bytes as characters: printable ones as themselves, the rest from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = (b for b in range(256) if b not in printable)
        spelled = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(spelled.__getitem__, token)): i
                 for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """All parts, each led by a space, are encoded as one text and told apart by their lengths."""
        ids = np.array(self.encoding.encode_ordinary("".join(" " + part for part in parts)), "<u4")
        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        cuts = 4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)
        data, cuts = ids.tobytes(), cuts.tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them for the whole text."""
        return [ids for some in _slices(texts) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        first, rest = [], []
        for text in texts:
            if self.special.search(text):     # such a text is cut at its special tokens first
                parts = [text]
            else:
                parts = self.PART_START.split(text) if self.SPACE_RUN.search(text) else text.split(" ")
            first.append(self._ids(parts[0]))
            rest.append(parts[1:])
        return [b"".join([start, *values]) for start, values in zip(first, self.values_of(rest), strict=True)]


class PieceCounts(_Remembering):
    """Token counts of a SentencePiece model, without begin and end tokens."""

    WORD_END = re.compile(r"(?<=[^ ]) ")

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.separable = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode_parts(self, parts: list[str]) -> list[int]:
        # An empty part is a space of its own at the end of a text.
        return [len(ids) if part else 1 for part, ids in zip(parts, self.model.encode(parts, num_threads=1), strict=True)]

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.separable or "▁" in text:      # the model's own sign for a space
            return [text]
        return self.WORD_END.split(text) if text[0] == " " or "  " in text else text.split(" ")

    def count(self, texts: list[str]) -> list[int]:
        return [sum(values) for some in _slices(texts) for values in self.values_of([self._cut(text) for text in some])]


@lru_cache(maxsize=2)
def byte_level_ids(path: str) -> ByteLevelIds:
    return ByteLevelIds(path)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)
