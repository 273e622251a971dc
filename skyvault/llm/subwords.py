"""SentencePiece encoding and decoding with one forward pass over a trie of distinct words.

A text's pieces never reach over the start of a word, so a block of texts needs each distinct marked word only once. The
words are sorted, which puts them in the depth-first order of their trie: a word keeps the forward states of the prefix that
it shares with the word before it and only computes the rest.

The forward state after a prefix says which piece ends there. For a unigram model that is the piece on the best-scoring
path (Viterbi). For a BPE model, scores are merge priorities and don't add up; there the state is the one piece that can end
there, because a sequence of pieces is the model's own encoding exactly if merging leaves each pair of neighbours as it is.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyvault.llm.shared import add_columns
from skyvault.llm.textarrays import ranges

MARK = "▁"    # SentencePiece's sign for a space
BLOCK_CHARS = 4_000_000
KNOWN_PAIRS = 300_000
_NEVER = float("-inf")
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default of piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Pieces:
    """A model's vocabulary, with encoding and decoding."""

    def __init__(self, model: bytes, unigram: bool | None = None) -> None:
        import sentencepiece
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = m.get_piece_size()
        self.text = [m.id_to_piece(i) for i in range(n)]
        self.byte = {int(self.text[i][3:5], 16): i for i in range(n) if m.is_byte(i)}
        self.unknown = m.unk_id()
        self.score = {self.text[i]: m.get_score(i) for i in range(n)
                      if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        self.number = {p: m.piece_to_id(p) for p in self.score}
        # Every beginning of a piece, and whether it is a piece itself.
        self.beginnings = {p[:i]: False for p in self.score for i in range(1, len(p))} | dict.fromkeys(self.score, True)
        scores = [*self.score.values()]
        # Merge priorities are 0, -1, -2 ...; log probabilities aren't whole numbers.
        self.unigram = any(s != int(s) for s in scores) if unigram is None else unigram
        self.unknown_score = min(scores, default=0.0) - 10
        # Pairs looked at lately; forgotten when there are KNOWN_PAIRS of them.
        self.stays: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_stays = 0
        value = {i: bytes([b]) for b, i in self.byte.items()} | {self.unknown: " ⁇ ".encode()}
        value |= dict.fromkeys((m.bos_id(), m.eos_id(), m.pad_id()), b"")
        shown = [value.get(i, self.text[i].replace(MARK, " ").encode()) for i in range(n)]
        self.piece_bytes = np.array([len(x) for x in shown])
        self.piece_starts = np.cumsum(self.piece_bytes) - self.piece_bytes
        self.all_bytes = np.frombuffer(b"".join(shown), dtype=np.uint8)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its characters in order of priority."""
        parts = list(text)
        score = self.score.get
        gains = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > _NEVER:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def pair_stays(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart and whole."""
        got = self.merged(left + right) == ([left, right] if left else [right])
        if self.n_stays >= KNOWN_PAIRS:
            self.stays.clear()
            self.n_stays = 0
        self.stays[left][right] = got
        self.n_stays += 1
        return got

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each word."""
        out, before = {}, ""
        ends: list[str] = [""]           # the piece that ends after each prefix of the current word
        totals: list[float] = [0.0]      # the best path's score there
        growing: list[list[int]] = [[]]  # where pieces begin that may still go on there
        beginnings, pairs, unigram, score = self.beginnings, self.stays, self.unigram, self.score
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del ends[shared + 1:], totals[shared + 1:], growing[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                piece, total, alive = None, self.unknown_score + totals[end - 1], []
                for start in (*growing[-1], end - 1):
                    p = word[start:end]
                    whole = beginnings.get(p)
                    if whole is None:
                        continue
                    alive.append(start)
                    if not whole:
                        continue
                    if unigram:
                        if piece is None and start == end - 1 or totals[start] + score[p] > total:
                            piece, total = p, totals[start] + score[p]
                    elif piece is None:
                        stays = pairs[ends[start]].get(p)
                        if stays or stays is None and self.pair_stays(ends[start], p):
                            piece = p
                ends.append(piece or word[end - 1])
                totals.append(total)
                growing.append(alive)
            path, at = [], len(word)
            while at:
                path.append(ends[at])
                at -= len(ends[at])
            out[word] = self.ids(path[::-1])
            before = word
        return out

    def ids(self, pieces: list[str]) -> list[int]:
        out = []
        for p in pieces:
            number = self.number.get(p)
            if number is not None:
                out.append(number)
            elif self.byte:
                out.extend(self.byte[b] for b in p.encode())
            elif not out or out[-1] != self.unknown:    # neighbouring unknown characters are one piece
                out.append(self.unknown)
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for a null or empty one."""
        blocks, at = [], 0
        while at < len(texts):
            number: dict[str, int] = {}
            order, edges, size = [], [0], 0
            while at < len(texts) and size < BLOCK_CHARS:
                text = texts[at].as_py()
                words = _WORDS.findall(self.model.normalize(text).replace(" ", MARK)) if text else []
                order.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)))
                edges.append(edges[-1] + len(words))
                size += len(text or "")
                at += 1
            table = self.encode_words(number)
            ids = [table[w] for w in number]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int32, int(count.sum()))
            words = np.concatenate(order)
            ends = np.concatenate([[0], np.cumsum(count[words])])[edges]
            blocks.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                flat[ranges((np.cumsum(count) - count)[words], count[words])])))
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        count = self.piece_bytes[ids]
        raw = self.all_bytes[ranges(self.piece_starts[ids], count)].tobytes()
        text = raw.decode(errors="replace")
        return text[1:] if text.startswith(" ") else text

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each sequence; a null or empty one stands for no text."""
        return pa.array((self.decode(x.values.to_numpy()) if x.is_valid and len(x) else "" for x in ids), pa.string())


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with token_ids, the pieces of each whole text; a null or empty text has none.

    A column of that name is replaced; all other columns and repeated rows stay as they are.
    """
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"token_ids": _pieces(model).encode(batch["text"])}

    return add_columns(docs, run, "token_ids array<int>")


def with_decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (with token_ids) and decoded, the text that they stand for; null or no ids give an empty one.

    A column of that name is replaced; all other columns and repeated rows stay as they are.
    """
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"decoded": _pieces(model).decode_all(batch["token_ids"])}

    return add_columns(tokens, run, "decoded string")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with token_ids and decoded, as by ``encode_texts`` and ``with_decoded``, with one worker process for each task."""
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        pieces = _pieces(model)
        ids = pieces.encode(batch["text"])
        return {"token_ids": ids, "decoded": pieces.decode_all(ids)}

    return add_columns(docs, run, "token_ids array<int>, decoded string")


_LOADED: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """One vocabulary for each worker process."""
    if model not in _LOADED:
        _LOADED[model] = Pieces(model)
    return _LOADED[model]
