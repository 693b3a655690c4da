"""SentencePiece encoding and decoding with a batched Viterbi search.

Words of equal length advance together, one character at a time. The hashes of all substrings that
end there probe the sorted hashes of the vocabulary's pieces, and the best way to each position is
kept as a backpointer. In a unigram model the best way has the highest sum of piece scores. In a
byte-pair model a way only counts if its last two pieces would stay apart when their characters are
merged; exactly one way to each position does, and it gives the ids of the original merge order.

Texts are split before each run of blanks, which no piece of a supported vocabulary crosses.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.llm.encoding import WordMemory
from strata.llm.text import map_texts, sum_by_text

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in pieces
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES_AFTER = 1 << 21  # ids from here on stand for single characters without a piece, until they become bytes


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


class PieceModel:
    """The pieces, scores and kind of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm, kind = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} changes texts before it encodes them, or has no bytes to fall back on")
        self.merges = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if any(BLANK in piece.lstrip(BLANK) for piece in plain):
            raise ValueError(f"{path} has pieces that go on after a blank")
        self.ids, self.pieces = plain, [p.piece for p in model.pieces]
        self.scores = np.array([p.score for p in model.pieces])
        self.bytes = np.zeros(256, np.uint32)
        raw = [b"" if p.type in (kind.CONTROL, kind.UNKNOWN) else p.piece.replace(BLANK, " ").encode() for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                raw[i] = bytes([int(p.piece[1:-1], 16)])
                self.bytes[raw[i][0]] = i
        self.raw = pa.array(raw, pa.binary())
        self.longest = max(map(len, plain))
        keys = np.array([self._key(piece) for piece in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(plain.values()), np.int64)[order]
        self.powers = np.ones(self.longest + 1, np.uint64)
        with np.errstate(over="ignore"):
            for i in range(self.longest):
                self.powers[i + 1] = self.powers[i] * BASE
        if self.merges:
            self._take_apart()

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for char in piece:
            key = (key * int(BASE) + ord(char) + 1) % (1 << 64)
        return key

    def _merged(self, symbols: list[str]) -> tuple[list[str], int]:
        """Merge neighbours, best score and then leftmost first; also the length of the last merge's left part."""
        left = 0
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                piece = self.ids.get(symbols[i] + symbols[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best):
                    best, at = self.scores[piece], i
            if at < 0:
                return symbols, left
            left = len(symbols[at])
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]

    def _take_apart(self) -> None:
        """For each piece, when merging forms it and from which parts. One more entry stands for a lone character."""
        n = len(self.pieces)
        self.time = np.append(np.unique(-self.scores, return_inverse=True)[1], -1)
        self.key = np.zeros(n + 1, np.uint64)
        self.size = np.ones(n + 1, np.int64)
        self.parts = np.full((n + 1, 2), n)
        self.part_keys = np.zeros((n + 1, 2), np.uint64)
        self.formed = np.zeros(n + 1, bool)
        self.formed[n] = True
        scores, times = np.unique(self.scores[self.key_ids], return_counts=True)
        self.tied = np.append(np.isin(self.scores, scores[times > 1]), False)
        for piece, i in self.ids.items():
            symbols, left = self._merged([*piece])
            self.formed[i] = len(symbols) == 1
            self.key[i], self.size[i] = self._key(piece), len(piece)
            if len(piece) == 1:
                self.time[i] = -1
            elif self.formed[i]:
                for side, part in enumerate((piece[:left], piece[left:])):
                    self.parts[i, side] = self.ids[part] if len(part) > 1 else n
                    self.part_keys[i, side] = self._key(part)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of both pieces ends in just these two, for arrays of pieces.

        The merges are undone from the last one back. Had the characters next to the border been
        joined at any time before the merge undone last, the pieces would not have stayed apart.
        """
        lone = len(self.pieces)
        x, y = np.minimum(left, lone), np.minimum(right, lone)
        with np.errstate(over="ignore"):
            x_key = np.where(left < BYTES_AFTER, self.key[x], (left - BYTES_AFTER + 1).astype(np.uint64))
            y_key = np.where(right < BYTES_AFTER, self.key[y], (right - BYTES_AFTER + 1).astype(np.uint64))
            apart = self.formed[x] & self.formed[y]
            by_hand = np.flatnonzero(self.tied[x] & self.tied[y])  # equal scores: the order of merges depends on places
            until, right_last = np.full(len(x), len(self.scores) + 1), np.zeros(len(x), bool)
            open_ = np.flatnonzero(apart)
            while len(open_):
                a, b = x[open_], y[open_]
                keys = x_key[open_] * self.powers[self.size[b]] + y_key[open_]
                place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                joined = np.where(self.keys[place] == keys, self.time[self.key_ids[place]], len(self.scores) + 2)
                broken = (joined < until[open_]) | ((joined == until[open_]) & right_last[open_])
                apart[open_[broken]] = False
                undo_right = self.time[b] >= self.time[a]
                go_on = ~broken & (np.maximum(self.time[a], self.time[b]) >= 0)
                for side, own in ((1, go_on & ~undo_right), (0, go_on & undo_right)):
                    at, piece = open_[own], (b if side == 0 else a)[own]
                    until[at], right_last[at] = self.time[piece], side == 0
                    (y if side == 0 else x)[at] = self.parts[piece, side]
                    (y_key if side == 0 else x_key)[at] = self.part_keys[piece, side]
                open_ = open_[go_on]
        for i in by_hand.tolist():
            pair = [self.pieces[p] for p in (int(left[i]), int(right[i]))]
            apart[i] = self._merged([*"".join(pair)])[0] == pair
        return apart

    def _search(self, codes: np.ndarray) -> np.ndarray:
        """The piece that ends each best way, at every position of words of one length."""
        n, length = codes.shape
        hashes = np.zeros((n, length + 1), np.uint64)
        last = np.full((n, length + 1), -1, np.int64)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        rows = np.arange(n)
        for end in range(1, length + 1):
            with np.errstate(over="ignore"):
                hashes[:, end] = hashes[:, end - 1] * BASE + codes[:, end - 1] + np.uint64(1)
                sizes = np.arange(1, min(end, self.longest) + 1)
                keys = hashes[:, end, None] - hashes[:, end - sizes] * self.powers[sizes]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[place] == keys
            pieces = np.where(known, self.key_ids[place], -1)
            scores = np.where(known, self.scores[pieces] + best[:, end - sizes], -np.inf)
            lone = ~known[:, 0]  # a character without a piece of its own
            pieces[lone, 0] = BYTES_AFTER + codes[lone, end - 1]
            scores[lone, 0] = best[lone, end - 1] - 1e10
            if self.merges:
                row, size = np.nonzero((scores > -np.inf) & (sizes < end))
                before = last[row, end - sizes[size]]
                scores[row, size] = np.where(self._apart(before, pieces[row, size]), scores[row, size], -np.inf)
            chosen = np.argmax(scores, axis=1)
            last[:, end], best[:, end] = pieces[rows, chosen], scores[rows, chosen]
        return last

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, blanks written as spaces, and how many each has."""
        texts = [w.replace(" ", BLANK) for w in words.to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        found: list[list[int]] = [[] for _ in texts]
        for length in np.unique(lengths[lengths > 0]).tolist():
            same = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // length)
            for own in (same[i:i + step] for i in range(0, len(same), step)):
                for i, last in zip(own.tolist(), self._search(_codes([texts[i] for i in own], length)).tolist()):
                    end, ids = length, []
                    while end:
                        piece = last[end]
                        if piece >= BYTES_AFTER:
                            ids.extend(self.bytes[list(chr(piece - BYTES_AFTER).encode()[::-1])].tolist())
                            end -= 1
                        else:
                            ids.append(piece)
                            end -= len(self.pieces[piece])
                    found[i] = ids[::-1]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[PieceModel, WordMemory]:
    model = PieceModel(path)
    return model, WordMemory(model.encode)


def encode_pieces(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, as the SentencePiece library gives them, and how many each text has."""
    spaced = pc.replace_substring(texts, BLANK, " ")
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", pc.binary_join_element_wise(" ", spaced, ""))
    ends = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[:ends[-1]]
    blank = data == 0x20
    starts = np.flatnonzero(blank & ~np.concatenate(([False], blank[:-1])))  # the first of each run of blanks
    cuts = np.union1d(starts, ends).astype(np.int32)
    words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    counts = np.diff(np.searchsorted(cuts, ends))
    ids, lengths = piece_model(path)[1].ids_of(words)
    return ids, sum_by_text(lengths, counts)


def decode_pieces(ids: np.ndarray, counts: np.ndarray, path: str) -> pa.Array:
    """The texts of consecutive runs of ids. Bytes that form no UTF-8 become replacement characters."""
    raw = piece_model(path)[0].raw.take(pa.array(ids))
    ends = np.frombuffer(raw.buffers()[1], np.int32)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
    bounds = ends[np.concatenate(([0], np.cumsum(counts)))]
    joined = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(np.ascontiguousarray(bounds)), raw.buffers()[2] or pa.py_buffer(b"")])
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
    return pc.utf8_slice_codeunits(texts, 1) if len(texts) else texts  # without the blank put before each text


def piece_report(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text, decode the ids again and report both.

    One row per input row: doc_id, n_tokens, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8, equal to the text's own digest unless
    it holds U+2581, which reads as a space). NULL and empty texts have no ids.
    """

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encode_pieces(batch.column("text"), model)
        raw, ends = memoryview(ids.astype("<u4")).cast("B"), np.cumsum(counts)
        sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in decode_pieces(ids, counts, model).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(sums, pa.int64()), pa.array(digests, pa.string())],
                                          ["doc_id", "n_tokens", "ids_crc32", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, n_tokens long, ids_crc32 long, decoded_sha256 string", report)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every row of the documents table."""
    return piece_report(spark.read.parquet(f"{folder}/documents.parquet"), default_model())
