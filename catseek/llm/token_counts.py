"""Token counts of a unigram vocabulary, computed once for each shared word beginning."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from catseek.llm.text import read_documents

#: What stands before every word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a Python worker remembers at most.
KNOWN_WORDS = 500_000
_NO_BREAKS = str.maketrans({c: " " for c in "\t\n\x0b\x0c\r"})


def piece_scores(file: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file, by Zipf's law over its order."""
    pieces = SentencePieceProcessor(model_file=file)
    ordinary = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ordinary))))
    return {pieces.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ordinary)}


class TokenCounter:
    """Number of tokens in the likeliest segmentation of each word.

    Distinct words form a trie.  Forward scores of a node, the best log probability
    of its prefix and the tokens that it takes, depend on the prefix alone, so
    words share them.  In sorted order the walk through the trie is depth first:
    only the scores on the path to the current word are held, and each node is
    computed once.  Where words end, their token counts are stored.  A character
    that no piece covers is written as its UTF-8 bytes, one token each.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores))
        self._worst = min(scores.values()) - 10
        self.counts: dict[str, int] = {"": 0}

    def add(self, words: Iterable[str]) -> None:
        """Count the tokens of words that are not known yet."""
        path, before = [(0.0, 0)], ""
        for word in sorted(set(words).difference(self.counts)):
            text = WORD_START + word
            shared = len(os.path.commonprefix((text, before)))
            del path[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                path.append(self._forward(text, end, path))
            self.counts[word], before = path[-1][1], text

    def _forward(self, text: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        score, tokens = path[end - 1]
        unknown = len(text[end - 1].encode("utf-8", "replace"))
        best = (score + self._worst * unknown, tokens + unknown)
        for start in range(max(0, end - self._longest), end):
            piece = self._scores.get(text[start:end])
            if piece is not None and path[start][0] + piece > best[0]:
                best = (path[start][0] + piece, path[start][1] + 1)
        return best


def count_tokens(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every text; a null or empty text has none of either."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(piece_scores(vocabulary_file))
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                words = [[w for w in (text or "").translate(_NO_BREAKS).split(" ") if w] for text in part["text"]]
                if len(counter.counts) > KNOWN_WORDS:
                    counter.counts.clear()
                counter.add(set().union(*words))
                tokens = [sum(map(counter.counts.__getitem__, x)) for x in words]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": list(map(len, words)), "n_tokens": tokens})

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents of a corpus; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, path), os.path.join(folder, "piece_bpe_32k.model"))
