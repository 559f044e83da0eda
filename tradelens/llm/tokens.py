"""Token ids of whole texts, each distinct piece of text encoded once.

A subword tokenizer splits a text into pieces before it merges symbols, and
no piece reaches across a space that a visible character follows, from a
letter or digit to a full stop or comma after it, or across the start of a
single line break. So a text is cut at all of these, each distinct piece is
encoded once by the ``tokenizers`` library, and a text's ids are looked up
and joined. The ids
equal those of encoding the whole text, several times sooner, because most
words of a corpus have been seen before.
"""

from __future__ import annotations

import itertools
import os
import re

import numpy as np

# Pieces that one Python worker remembers, about 200 bytes each. The first
# ones seen stay, as frequent words come early; later ones are encoded again
# in each batch, so memory stays bounded however many words there are.
MAX_PIECES = 600_000
# New pieces encoded in one call.
_TOGETHER = 256

_SPACE = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" (?!\S)")
# Marks a piece that follows the one before it without a space.
_JOINED = "\0"
# Marks are cut off only from common letters: a normaliser may turn others into
# a letter and an accent, which belongs with the mark.
_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ÿΑ-Ρα-ωА-Яа-я"
_CUT_BEFORE = re.compile(rf"[.,](?<=[{_LETTERS}].)|\n(?<=\S\n)(?=\S)")


class _Numbers(dict):
    """Numbers each new key in order of appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of pieces."""

    def __init__(self, tokenizer_path: str, max_pieces: int = MAX_PIECES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_pieces = max_pieces
        self.numbers = _Numbers()
        # Piece k has the lengths[k] ids of flat from starts[k] on.
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays."""
        before = self.starts, self.lengths, self.flat
        coded = [self._codes(text) for text in texts]
        self._learn()
        encoded = [self._ids(codes) for codes in coded]
        if len(self.numbers) > self.max_pieces:
            self.starts, self.lengths, self.flat = before
            while len(self.numbers) > len(self.starts):
                self.numbers.popitem()
        return encoded

    def _codes(self, text: str):
        """The numbers of a text's pieces; a text naming a special token stays whole."""
        if _JOINED in text or any(token in text for token in self.special):
            return text
        text = _JOINED + _CUT_BEFORE.sub(rf" {_JOINED}\g<0>", text)
        pieces = _SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))

    def _learn(self):
        """Encode the pieces that have a number but no ids yet."""
        known = len(self.starts)
        fresh = [key for key, _ in zip(reversed(self.numbers), range(len(self.numbers) - known))]
        fresh.reverse()
        starts = np.zeros(len(fresh), np.int64)
        lengths = np.zeros(len(fresh), np.int64)
        flat, end = [self.flat], len(self.flat)

        def add(places, ids, counts):
            nonlocal end
            lengths[places] = counts
            starts[places] = end + np.cumsum(counts) - counts
            flat.append(np.array(ids, np.uint32))
            end += len(ids)

        # Pieces that begin with white space can follow each other in one text.
        # Where white space also ends one, an id's place doesn't show its owner.
        texts = [key[1:] if key.startswith(_JOINED) else " " + key for key in fresh]
        plain = [
            k for k, text in enumerate(texts)
            if text.startswith((" ", "\n")) and not text[-1].isspace()
        ]
        for at in range(0, len(plain), _TOGETHER):
            places = plain[at : at + _TOGETHER]
            words = [texts[k] for k in places]
            found = self.tokenizer.encode("".join(words), add_special_tokens=False)
            # Where each id begins tells which word it belongs to.
            ends = np.cumsum([len(word) for word in words])
            begins = np.fromiter(itertools.chain.from_iterable(found.offsets), np.int64)[::2]
            owners = np.searchsorted(ends, begins, side="right")
            add(places, found.ids, np.bincount(owners, minlength=len(words)))
        for k in sorted(set(range(len(fresh))).difference(plain)):
            ids = self.tokenizer.encode(texts[k], add_special_tokens=False).ids
            add([k], ids, np.array([len(ids)]))
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate(flat)

    def _ids(self, codes) -> np.ndarray:
        if isinstance(codes, str):
            return np.array(self.tokenizer.encode(codes, add_special_tokens=False).ids, np.uint32)
        starts, lengths = self.starts[codes], self.lengths[codes]
        after = np.cumsum(lengths)
        return self.flat[np.repeat(starts - after + lengths, lengths) + np.arange(after[-1])]


def piece_encoder(tokenizer_path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file.

    It hangs on the tokenizers module, because this package's own modules may
    be shipped anew with every task while a Python worker runs many tasks.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_piece_encoders", {})
    if tokenizer_path not in kept:
        kept.clear()
        kept[tokenizer_path] = PieceEncoder(tokenizer_path)
    return kept[tokenizer_path]


def document_ids(texts: list[str | None], tokenizer_path: str, end_id: int) -> list[np.ndarray]:
    """Each text's ids and then ``end_id``; null counts as empty."""
    end = np.array([end_id], np.uint32)
    encoded = piece_encoder(tokenizer_path).encode([text or "" for text in texts])
    return [np.concatenate([ids, end]) for ids in encoded]
