"""Token ids of whole texts, encoding each distinct word of a worker once.

The tokenizers used here split at white space first, so a text's ids are the
ids of its words in order. Most words of a corpus are repeats: the ids of the
words seen so far are kept per Python worker and looked up for a whole slice of
documents at once, and only new words go through the tokenizers library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from lessonboard.llm.words import Words, find_words

# A worker forgets its words when it knows this many, about 60 MB.
MAX_KNOWN_WORDS = 2_000_000


def gather(pool: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``pool[at[0]:at[0]+n[0]]``, ``pool[at[1]:at[1]+n[1]]``, ... one after another."""
    ends = np.cumsum(n)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at - ends + n, n)]


class WordEncoder:
    """Encodes words with a tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.n = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, words: Words, which: np.ndarray, hashes: np.ndarray) -> None:
        """``hashes`` are new and sorted; ``which`` names a word with each."""
        body = words.body.tobytes()
        texts = [
            body[a:b].decode("utf-8", "replace")
            for a, b in zip(words.start[which].tolist(), words.end[which].tolist(), strict=True)
        ]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        n = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(n.sum()))
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, len(self.pool) + np.cumsum(n) - n)
        self.n = np.insert(self.n, place, n)
        self.known = np.insert(self.known, place, hashes)
        self.pool = np.concatenate((self.pool, flat))

    def _find(self, words: Words) -> np.ndarray:
        """Index of each word among the known ones."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.forget()
        distinct, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self._learn(words, first[new], distinct[new])
            place = np.searchsorted(self.known, distinct)
        return place[back]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        words = find_words(texts)
        place = self._find(words)
        total = np.concatenate(([0], np.cumsum(self.n[place])))
        return np.diff(total[words.first]).astype(np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, ``end_id`` after each text, and each text's number of ids."""
        words = find_words(texts)
        place = self._find(words)
        n = self.n[place]
        total = np.concatenate(([0], np.cumsum(n)))[words.first]
        ids = np.insert(gather(self.pool, self.at[place], n), total[1:], np.uint32(end_id))
        return ids, np.diff(total) + 1


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def word_encoder(tokenizer: Broadcast) -> WordEncoder:
    """This worker's encoder for the tokenizer; it lives on between tasks."""
    return _encoder(tokenizer.value)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Sends a tokenizer file that the driver can read to all workers."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def default_tokenizer() -> str:
    """The word tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
