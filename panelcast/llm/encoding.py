"""Token ids of whole texts with the tokenizers library, remembering pieces already seen."""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Tokenizers whose tokens never span the place before a blank that starts a word.
_BLANK_SAFE_NORMALIZERS = {"NFC", "Replace", "Lowercase"}
# Pieces end before a blank that starts a word, and between a letter and a mark of punctuation after it.
# The first branch is a shortcut for plain words.
_PIECES = re.compile(
    r" ?[A-Za-z]++(?= \S|[.,;:!?\n])|.+?(?:(?= \S)|(?<=[A-Za-z])(?=[.,;:!?\n])|\Z)", re.DOTALL)
# One word of Latin letters, which every such tokenizer takes as one unit.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Byte-level vocabularies spell bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

# Texts are encoded in blocks of about this many letters.
BLOCK_LETTERS = 500_000
# Remembered token ids at most, before the next block starts anew.
MAX_IDS = 1 << 24


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _steps(part: dict | None, key: str) -> list[dict]:
    if part is None:
        return []
    return part[key] if part["type"] == "Sequence" else [part]


def _cuts_at_blanks(config: dict) -> bool:
    pre = _steps(config["pre_tokenizer"], "pretokenizers")
    if not pre or any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in config["added_tokens"]):
        return False
    first = pre[0]
    by_bytes = first["type"] == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]
    by_words = first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
    normalizers = {step["type"] for step in _steps(config["normalizer"], "normalizers")}
    return (by_bytes or by_words) and pre[-1]["type"] == "ByteLevel" and normalizers <= _BLANK_SAFE_NORMALIZERS


class Encoder:
    """Encodes texts exactly as the tokenizer does, several times faster on running text.

    Byte-level and word-level tokenizers always cut a text before a blank that is
    followed by a visible character, and after a letter that is followed by
    punctuation.  The ids of a text are therefore the ids of those pieces in
    order.  Each distinct piece is encoded once and remembered, until more than
    ``capacity`` pieces are known; single words go straight to the tokenizer's
    model.  Other tokenizers get whole texts, which are not remembered.
    """

    def __init__(self, path: str, capacity: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as source:
            config = json.load(source)
        self.cuts = _cuts_at_blanks(config)
        self.split = _PIECES.findall if self.cuts else lambda text: [text]
        self.lower = "Lowercase" in {step["type"] for step in _steps(config["normalizer"], "normalizers")}
        self.keeps_blanks = config["pre_tokenizer"] is not None and config["pre_tokenizer"]["type"] == "ByteLevel"
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.capacity = capacity
        self._forget()

    def _forget(self) -> None:
        # A new piece gets the next number when it is looked up; the first ``learned`` ones have their ids.
        self.known: dict[str, int] = defaultdict(itertools.count().__next__)
        self.learned = 0
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        words = [self.cuts and _WORD(piece) is not None for piece in pieces]
        others = iter(self.tokenizer.encode_batch_fast([p for p, w in zip(pieces, words) if not w], add_special_tokens=False))
        return [self._word_ids(p) if w else next(others).ids for p, w in zip(pieces, words)]

    def _word_ids(self, word: str) -> list[int]:
        word = word if self.keeps_blanks else word.lstrip()
        word = word.lower() if self.lower else word
        return [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(_SPELLING))]

    def _learn(self) -> None:
        """Encode the pieces that were looked up for the first time."""
        new = list(itertools.islice(reversed(self.known), len(self.known) - self.learned))[::-1]
        for at in range(0, len(new), 10_000):
            encoded = self._encoded(new[at:at + 10_000])
            count, end = self.learned, self.ends[self.learned]
            ends = end + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            while len(self.ends) < count + len(encoded) + 1:
                self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            self.ends[count + 1:count + 1 + len(encoded)] = ends
            self.ids[end:ends[-1]] = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(ends[-1] - end))
            self.learned += len(encoded)

    def _encode_block(self, texts: list[str], end_id: int | None) -> Iterator[np.ndarray]:
        if not self.cuts or self.learned > self.capacity or self.ends[self.learned] > MAX_IDS:
            self._forget()
        pieces, counts = [], [0]
        for text in texts:
            pieces += self.split(text) if text else []
            counts.append(len(pieces))
        places = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self._learn()
        first = self.ends[places]
        sizes = self.ends[places + 1] - first
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        limits = total[counts]
        for a, b in zip(limits[:-1], limits[1:]):
            yield ids[a:b] if end_id is None else np.append(ids[a:b], np.uint32(end_id))

    def encode(self, texts: list[str | None], end_id: int | None = None) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, with ``end_id`` appended; NULL counts as empty."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_LETTERS:
                yield from self._encode_block(block, end_id)
                block, size = [], 0
        yield from self._encode_block(block, end_id)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for ``path``, shared by its tasks."""
    return Encoder(path)
