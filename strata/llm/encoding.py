"""Token ids of whole texts with a `tokenizers` vocabulary that drops white space.

Such a vocabulary never joins characters across white space, so a text's ids are its words' ids in
order. Each distinct word goes through the library once per Python worker; texts are then put
together with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.text import split_words, sum_by_text

WORD_FILE = "word_bpe_49k.json"
BATCH_WORDS = 10_000  # given to the library at a time, whose results take about a kilobyte a word
JOINED_WORDS = 200  # simple words given to the library as one text
MAX_WORDS = 1_000_000  # distinct words remembered by a worker; beyond it, the memory starts anew


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


class WordMemory:
    """Ids of words, so that a worker encodes each distinct word once.

    ``encode`` turns an array of distinct words into all their ids and the number of ids of each.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word is remembered, or -1."""
        return pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy(zero_copy_only=False).astype(np.int64)

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many each word has."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        coded = words.dictionary_encode()
        place = self._places(coded.dictionary)
        new = np.flatnonzero(place < 0)
        if len(self._words) + len(new) > MAX_WORDS:
            self._forget()
            new = np.arange(len(place))
        if len(new):
            place[new] = len(self._words) + np.arange(len(new))
            added = coded.dictionary.take(pa.array(new))
            ids, lengths = self._encode(added)
            self._words = pa.concat_arrays([self._words, added])
            self._ids = np.concatenate((self._ids, ids))
            self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum(lengths)))
        place = place[coded.indices.to_numpy()]
        starts, lengths = self._ends[place], self._ends[place + 1] - self._ends[place]
        before = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))], lengths


def flat_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array and their lengths."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


@lru_cache(maxsize=2)
def word_memory(path: str) -> WordMemory:
    """The remembered words of the vocabulary in ``path``, which must drop white space."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    if 2 * tokenizer.encode("a", add_special_tokens=False).ids != tokenizer.encode("a\n a", add_special_tokens=False).ids:
        raise ValueError(f"{path} encodes white space; texts can't be encoded word by word")

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), bool)  # ids that end a word
    last[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def one_by_one(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = (words[i:i + BATCH_WORDS].to_pylist() for i in range(0, len(words), BATCH_WORDS))
        return flat_lists([e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)])

    def joined(words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words joined by spaces, which is faster; None unless they have as many ``ends`` as expected."""
        texts = [" ".join(words[i:i + JOINED_WORDS].to_pylist()) for i in range(0, len(words), JOINED_WORDS)]
        ids, _ = flat_lists([e.ids for i in range(0, len(texts), 50) for e in tokenizer.encode_batch_fast(texts[i:i + 50], add_special_tokens=False)])
        found = np.flatnonzero(last[ids])
        return (ids, np.diff(found[np.cumsum(ends) - 1], prepend=-1)) if len(found) == ends.sum() else None

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Letters are one word to the vocabulary, and a mark after them is another: never fewer, so their sum tells whether all are right.
        letters, marked = (pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False) for pattern in (r"^\p{L}+$", r"^\p{L}+[.,;:!?]$"))
        plain = np.flatnonzero(letters | marked)
        quick = joined(words.take(pa.array(plain)), 1 + marked[plain]) if suffix and len(plain) else None
        if quick is None:
            return one_by_one(words)
        rest = np.flatnonzero(~(letters | marked))
        slow = one_by_one(words.take(pa.array(rest)))
        lengths = np.zeros(len(words), np.int64)
        lengths[plain], lengths[rest] = quick[1], slow[1]
        ids, is_plain = np.empty(int(lengths.sum()), np.uint32), np.repeat(letters | marked, lengths)
        ids[is_plain], ids[~is_plain] = quick[0], slow[0]
        return ids, lengths

    return WordMemory(encode)


def encode_texts(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts, each followed by ``end_id``, in one array; and the number of ids of each text."""
    words, counts = split_words(texts)
    ids, lengths = word_memory(path).ids_of(words)
    sizes = sum_by_text(lengths, counts)
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
