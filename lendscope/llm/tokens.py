"""Byte-level BPE token ids for whole batches of texts.

Most words of a corpus repeat, so a batch is cut at its single spaces, each
distinct piece is encoded once, and numpy lays out the ids. A cut
between two non-space characters never changes the ids: the vocabulary's split
pattern attaches a space to the word that follows it and never joins a
character to a later space.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken

#: The public split pattern of the byte-level vocabularies, with possessive
#: repeats so that no match is tried twice.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Characters encoded together; bounds the memory of a batch (a longer text is
#: a batch of its own).
BATCH_CHARS = 6_000_000


def default_vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes texts with a vocabulary stored as ``base64(token) rank`` lines.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            os.path.basename(vocabulary), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        size = max(ranks.values()) + 1
        self.opens_word = np.zeros(size, bool)
        self.partial_character = np.zeros(size, bool)
        for token, rank in ranks.items():
            self.opens_word[rank] = token.startswith(b" ")
            try:
                token.decode("utf-8")
            except UnicodeDecodeError:
                self.partial_character[rank] = True

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """``ids, ends``: all ids in order, and where each text's ids end."""
        encoded = [t.encode("utf-8") for t in texts]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_ends = np.cumsum(sizes)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = _piece_starts(data, (text_ends - sizes)[sizes > 0])
        lengths = np.diff(np.append(starts, len(data)))
        first, which = _distinct(data, starts, lengths)
        ids, id_starts = self._encode_pieces(data, starts[first], lengths[first])
        counts = np.diff(id_starts)[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return ids[_ragged(id_starts[:-1][which], counts)], ends[np.searchsorted(starts, text_ends)]

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and where each starts, with the total at the end.

        Pieces whose only space is their first character are encoded as one
        running text, whose tokens that open with a space mark the pieces.
        """
        spaces = np.concatenate(([0], np.cumsum(data == SPACE)))
        joined = (data[starts] == SPACE) & (spaces[starts + lengths] - spaces[starts] == 1) & (lengths > 1)
        text = data[_ragged(starts[joined], lengths[joined])].tobytes().decode("utf-8")
        running = np.asarray(self._encoding.encode_ordinary(text), np.uint32)
        marks = np.flatnonzero(self.opens_word[running])
        alone = [
            self._encoding.encode_ordinary(data[s : s + n].tobytes().decode("utf-8"))
            for s, n in zip(starts[~joined].tolist(), lengths[~joined].tolist())
        ]
        counts = np.empty(len(starts), np.int64)
        counts[joined] = np.diff(np.append(marks, len(running)))
        counts[~joined] = [len(x) for x in alone]
        id_starts = np.concatenate(([0], np.cumsum(counts)))
        ids = np.empty(id_starts[-1], np.uint32)
        from_running = np.repeat(joined, counts)
        ids[from_running] = running
        ids[~from_running] = np.fromiter((t for x in alone for t in x), np.uint32)
        return ids, id_starts


SPACE = 0x20
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at each single space between two
    characters that are surely not white space (printable ASCII, or a two-byte
    character above U+00BF)."""
    at = np.flatnonzero(data[2:-1] == SPACE) + 2
    before, earlier, after = data[at - 1], data[at - 2], data[at + 1]
    ends_word = ((before > SPACE) & (before < 0x7F)) | ((before >= 0x80) & (earlier >= 0xC3) & (earlier < 0xE0))
    opens_word = ((after > SPACE) & (after < 0x7F)) | ((after >= 0xC3) & (after < 0xE0))
    inner = np.zeros(len(data) + 1, bool)
    inner[at[ends_word & opens_word]] = True
    # A space that ends or opens a text has its neighbour in another text.
    inner[text_starts[text_starts > 0] - 1] = False
    inner[text_starts] = True
    return np.flatnonzero(inner)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _distinct(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``first, which``: one piece of each content, and the content of each piece."""
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    hashes = np.add.reduceat(_BYTE_CODES[data] * powers[place], starts)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    same = np.array_equal(lengths, lengths[first][which]) and np.array_equal(
        data[np.repeat(starts[first][which], lengths) + place], data
    )
    if not same:  # two contents share a hash
        everything = np.arange(len(starts))
        return everything, everything
    return first, which


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> BatchEncoder:
    """The encoder of a vocabulary, read once in each Python worker."""
    return BatchEncoder(vocabulary)


def batches(texts: Sequence[str], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` that hold at most ``limit`` characters or one text."""
    start = chars = 0
    for k, text in enumerate(texts):
        if chars and chars + len(text) > limit:
            yield slice(start, k)
            start, chars = k, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
