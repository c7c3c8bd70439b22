"""Packing tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from string import ascii_letters, digits, punctuation, whitespace
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catseek.llm.text import broadcast_if_small, read_documents
from catseek.session import reliable_checkpoint

SEQUENCE_LENGTH = 4096
#: Id that ends every document.
END_ID = 1
#: Pieces that one task packs on average; more pieces make more tasks.
PIECES_PER_TASK = 50_000
#: Characters of text that are encoded together, about.
TEXT_SIZE = 8_000_000
#: Words that are merged together at most, so that their tokens stay in the processor's cache.
MERGED_TOGETHER = 4096
#: Stands where no token is.
NO_TOKEN = -1
#: Letters of words that need not go through the tokenizer itself: those of one or two
#: bytes, such as Latin, Greek and Cyrillic ones, that normalisation only changes to lower case.
LETTERS = "".join(c for c in map(chr, range(0x800)) if c.isalpha() and normalize("NFC", c) == c and len(c.lower().encode()) == len(c.encode()))
_IS_LETTER, _IS_SPACE, _IS_SIGN = (np.array([chr(b) in x for b in range(256)]) for x in (ascii_letters, whitespace, digits + punctuation.replace("|", "")))
#: Whether the second of two bytes is the end of a letter.
_ENDS_LETTER = np.tile(_IS_LETTER, 256)
_ENDS_LETTER[[int.from_bytes(c.encode()) for c in LETTERS if not c.isascii()]] = True


def split_words(texts: list[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Words of all texts, and the number of each text's first word and of the end.

    Texts are cut after white space, which is left out, and where a letter and an
    ASCII sign meet.  Signs that may belong to letters stay with them: an apostrophe
    before a letter, as in "it's", and the bars of tokens such as ``<|endoftext|>``.
    """
    _, starts, data = pa.array(texts, pa.large_string()).buffers()
    starts, data = np.frombuffer(starts, np.int64), np.frombuffer(data or b"", np.uint8)
    sign, space = _IS_SIGN[data], _IS_SPACE[data]
    pair = data.astype(np.uint16)
    pair[1:] |= pair[:-1] << 8
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = space
    cut[1:-1] |= sign[:-1] & (data[:-1] != ord("'")) & _IS_LETTER[data[1:]]
    cut[1:-1] |= _ENDS_LETTER[pair[:-1]] & sign[1:]
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    ends = np.concatenate([[0], np.cumsum(np.diff(cuts) - space[cuts[1:] - 1])])
    words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[~space]))
    return words, np.searchsorted(cuts, starts)


class WordTokenizer:
    """Token ids of whole texts from the ids of their distinct words.

    The vocabulary splits texts at white space and between letters and signs
    before anything else, so a word has the same ids wherever it stands.  Most
    words of a large corpus are rare, and encoding them one by one takes the most
    time.  Words of ``LETTERS`` are therefore merged together, each step for all
    words of one length; the tokenizer itself encodes the others.
    """

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        model = json.loads(self._tokenizer.to_str())["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in model["merges"]])
        self._merged = np.array([vocabulary[a + b] for a, b in model["merges"]])
        self._inner, self._last = np.full((2, 256), NO_TOKEN)
        for letter in LETTERS.lower():
            shown = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for byte, sign in zip(letter.encode(), shown, strict=True):
                self._inner[byte], self._last[byte] = vocabulary[sign], vocabulary[sign + suffix]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the order of merges; after all others if it has none."""
        found = self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)
        return np.where(found < 0, len(self._pairs), found)

    def _merge(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length, a column of bytes each, one word after the other, and how many each has.

        A step merges the pair of each word that comes first in the order of merges,
        the leftmost of equal ones.  Tokens stay in the row of their first byte; rows
        above and below the words hold no token.
        """
        length, words = letters.shape
        tokens = np.full((length + 2, words), NO_TOKEN)
        tokens[1:-1] = self._inner[letters]
        tokens[-2] = self._last[letters[-1]]
        none = len(self._pairs) << 8
        order = np.full((length + 2, words), none)
        order[1:-2] = self._rank(tokens[1:-2], tokens[2:-1]) << 8 | np.arange(1, length)[:, None]
        before, after = np.arange(tokens.size) - words, np.arange(tokens.size) + words
        tokens, flat, best = tokens.ravel(), order.ravel(), order.min(axis=0)
        while len(word := np.flatnonzero(best < none)):
            row = best[word] & 255
            left = row * words + word
            right = after[left]
            following, previous = after[right], before[left]
            tokens[left], tokens[right] = self._merged[best[word] >> 8], NO_TOKEN
            after[left], before[following] = following, left
            flat[right] = none
            flat[left] = self._rank(tokens[left], tokens[following]) << 8 | row
            flat[previous] = self._rank(tokens[previous], tokens[left]) << 8 | previous // words
            best[word] = order[:, word].min(axis=0)
        tokens = tokens.reshape(-1, words).T
        return tokens[tokens != NO_TOKEN], (tokens != NO_TOKEN).sum(axis=1)

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        length = pc.binary_length(words).to_numpy()
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False) & (length < 255)
        _, starts, data = pc.utf8_lower(words).buffers()
        starts, data = np.frombuffer(starts, np.int64), np.frombuffer(data, np.uint8)
        others = np.flatnonzero(~plain)
        found = [x.ids for x in self._tokenizer.encode_batch_fast(words.take(pa.array(others)).to_pylist(), add_special_tokens=False)]
        numbers, ids, counts = [others], [np.array(list(chain.from_iterable(found)), np.int64)], [np.array(list(map(len, found)), np.int64)]
        for size in np.unique(length[plain]):
            same = np.flatnonzero(plain & (length == size))
            for first in range(0, len(same), MERGED_TOGETHER):
                part = same[first : first + MERGED_TOGETHER]
                merged, count = self._merge(data[starts[part] + np.arange(size)[:, None]])
                numbers.append(part), ids.append(merged), counts.append(count)
        ends = np.concatenate([[0], 4 * np.cumsum(np.concatenate(counts))])
        table = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
        return table.take(pa.array(np.argsort(np.concatenate(numbers))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words, firsts = split_words(texts)
        words = words.dictionary_encode()
        _, ends, ids = self._encode_words(words.dictionary).take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[firsts].tolist()
        ids = memoryview(ids or b"")
        return (bytes(ids[start:end]) for start, end in pairwise(ends))


@cache
def _load_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each Python worker."""
    return WordTokenizer(file)


def tokenize(df: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of every document, cut into pieces only where it is longer than ``length``.

    ``df`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before the piece), ``length`` and ``ids``, the
    piece's ids as little-endian unsigned 32-bit integers.  Every document ends
    with ``END_ID``, so a null or empty text gives one piece of length 1.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = _load_tokenizer(tokenizer_file)
        for batch in batches:
            texts = np.array(["" if text is None else text for text in batch["text"]], object)
            size = np.cumsum([len(text) for text in texts], dtype=np.int64)
            for number in np.unique(size // TEXT_SIZE):
                part = size // TEXT_SIZE == number
                rows = []
                for doc_id, found in zip(batch["doc_id"][part], tokenizer.encode(texts[part].tolist()), strict=True):
                    ids = found + end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        rows.append((doc_id, piece, start // 4, len(ids[start : start + 4 * length]) // 4, ids[start : start + 4 * length]))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    id_type = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by the sum-of-squares rule.

    Let N(g) be the number of open sequences with a gap of g.  Each item goes
    where the sum of N(g)**2 becomes smallest (Csirik et al., 2006): moving a
    sequence from gap g to g - item changes the sum by 2 * (N(g - item) - N(g)) + 2.
    That keeps many different gaps open, so a fitting one is there for whatever
    comes.  Of equally good gaps the smallest is taken.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, item in enumerate(lengths.tolist()):
        change = 2 * (count[: capacity + 1 - item] - count[item:]) + 2
        change[count[item:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * count[capacity - item] + 1  # a new sequence
        if count[item]:
            change[0] = 1 - 2 * count[item]  # a filled sequence is no longer open
        elif item == capacity:
            change[0] = 0
        gap = item + int(change.argmin())
        if gap == capacity:
            place, opened = opened, opened + 1
        else:
            place = open_at[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > item:
            open_at[gap - item].append(place)
            count[gap - item] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset`` to a table with ``length``.

    Pieces are dealt at random to tasks of bounded size, each of which fills
    sequences of its own, longest pieces first.  Tasks get lengths alone; their
    places are joined to the pieces by a number that each piece has for itself,
    as documents may be repeated.  Pieces and places are materialised, so a lost
    task finds the same rows again.  Lengths are 1 to ``capacity``.
    """
    pieces = reliable_checkpoint(pieces.withColumn("number", F.monotonically_increasing_id()))
    tasks = pieces.count() // PIECES_PER_TASK + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable")
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        sequence_id = group["task"].to_numpy(np.int64) * 2**32 + sequence
        return pd.DataFrame({"number": group["number"].to_numpy(), "sequence_id": sequence_id, "offset": offset})

    dealt = pieces.select("number", "length", F.floor(F.rand(0) * tasks).alias("task"))
    places = reliable_checkpoint(dealt.groupBy("task").applyInPandas(pack, "number long, sequence_id long, offset long"))
    return pieces.join(broadcast_if_small(places), "number").drop("number")


def pack_documents(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise and pack documents: the ids of each piece and where they lie in the training sequences."""
    return pack_pieces(tokenize(df, tokenizer_file))


def packed_documents(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a corpus and give a checksum of each piece's ids.

    The vocabulary's folder defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_documents(spark, path), os.path.join(folder, "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
