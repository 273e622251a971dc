"""The language of texts, word by word, with a linear-chain conditional random field.

Texts switch languages, so each word gets its own label: its score comes from the word itself (the lexicon), its beginning
and end, and its byte n-grams, all hashed to rows of a weight table; learned transitions say how likely a language goes on.
Forward-backward gives the labels' probabilities at each word, and a text's language is the one with the largest share.

The model is trained on a bounded sample of texts with a known language. Training sequences are made of stretches from two
of them, one after the other, so that the transitions see languages change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import add_columns
from skyvault.llm.textarrays import ALPHANUMERIC, Words, find_words, mix, texts

ROWS = 1 << 17
CHAIN = 32                 # words that a chain takes at a time; a text's chains are solved side by side
LETTER = ALPHANUMERIC.copy()
LETTER[48:58] = False
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _rows(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the weight table: for each byte of each word three n-grams that end there, and for each word four more."""
    size = w.end - w.start
    at = np.repeat(w.start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    letter = w.buf[at].astype(np.uint64)
    letter |= ((letter >= 65) & (letter <= 90)).astype(np.uint64) << np.uint64(5)
    begin = np.cumsum(size) - size
    before, gram, grams = np.full(len(letter), 1, dtype=np.uint64), letter, []
    before[1:] = letter[:-1]
    before[begin] = 1                                   # the word's edge is a letter of its own
    earlier = np.full(len(letter), 1, dtype=np.uint64)
    earlier[1:] = before[:-1]
    earlier[begin] = 2
    for salt, gram in ((3, before << np.uint64(8) | letter), (5, earlier << np.uint64(16) | before << np.uint64(8) | letter)):
        grams.append(((gram * np.uint64(2 * salt + 1) * _ODD) >> np.uint64(47)).astype(np.int64))
    last = begin + size - 1
    first3 = letter[begin] | letter[np.minimum(begin + 1, last)] << np.uint64(8) | letter[np.minimum(begin + 2, last)] << np.uint64(16)
    last3 = letter[last] | letter[np.maximum(last - 1, begin)] << np.uint64(8) | letter[np.maximum(last - 2, begin)] << np.uint64(16)
    own = [(mix(x * np.uint64(2) + np.uint64(i)) >> np.uint64(47)).astype(np.int64) for i, x in enumerate((first3, last3, w.hash))]
    return np.stack(grams), np.stack(own), begin


@dataclass
class Chain:
    """Weights of a linear-chain conditional random field over hashed features."""

    labels: list[str]
    weights: np.ndarray        # (ROWS, labels)
    transitions: np.ndarray    # (labels, labels), from row to column

    def emissions(self, grams: np.ndarray, own: np.ndarray, begin: np.ndarray) -> np.ndarray:
        if not len(begin):
            return np.zeros((0, len(self.labels)), dtype=np.float32)
        by_byte = self.weights[grams[0]]
        for g in grams[1:]:
            by_byte += self.weights[g]
        out = np.add.reduceat(by_byte, begin, axis=0)
        for o in own:
            out += self.weights[o]
        return out

    def marginals(self, scores: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities and summed transition probabilities; scores (chains, words, labels), words past length are void."""
        chains, words, n = scores.shape
        step = np.exp(self.transitions - self.transitions.max())
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, words):
            f = (forward[:, t - 1] @ step) * local[:, t]
            forward[:, t] = f / f.sum(axis=1, keepdims=True)
        for t in range(words - 2, -1, -1):
            b = (backward[:, t + 1] * local[:, t + 1]) @ step.T
            backward[:, t] = np.where((t + 1 < length)[:, None], b / b.sum(axis=1, keepdims=True), 1)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        pairs = np.einsum("cti,ctj->ctij", forward[:, :-1], local[:, 1:] * backward[:, 1:]) * step
        return both, pairs / pairs.sum(axis=(2, 3), keepdims=True)


def _padded(scores: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Scores of the words [first, first + size) of each chain, filled up with zeros."""
    at = first[:, None] + np.arange(CHAIN)
    out = scores[np.minimum(at, len(scores) - 1)]
    out[np.arange(CHAIN) >= size[:, None]] = 0
    return out


def _cut(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of each chain."""
    words = np.diff(first)
    chains = -(-words // CHAIN)
    text = np.repeat(np.arange(len(words)), chains)
    start = first[:-1][text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains))
    return start, np.minimum(CHAIN, first[1:][text] - start), text


def fit(sample: list[str], languages: list[str], passes: int = 5, rate: float = 0.3, seed: int = 3) -> Chain:
    """Train on texts and their languages by mini-batches with a rate of its own for each weight (AdaGrad)."""
    labels = sorted(set(languages))
    n = len(labels)
    model = Chain(labels, np.zeros((ROWS, n), dtype=np.float32), np.zeros((n, n), dtype=np.float32))
    parts = []
    for at, to, buf, offsets in texts(pa.array(sample, pa.string())):
        w = find_words(buf, offsets, LETTER, lower=True)
        if len(w.start):
            start, size, text = _cut(w.first)
            parts.append((w, *_rows(w), start, size, np.array([labels.index(x) for x in languages[at:to]])[text]))
    squares, steps = np.full((ROWS, n), 1e-2, dtype=np.float32), np.full((n, n), 1e-2, dtype=np.float32)
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for w, grams, own, begin, start, size, label in parts:
            bytes_of = np.diff(begin, append=grams.shape[1])
            order = draw.permutation(len(start))
            for batch in np.array_split(order, max(1, len(order) // 256)):
                # Two stretches of half a chain, usually from different texts, make one sequence.
                other = draw.permutation(batch)
                half = CHAIN // 2
                a, b = np.minimum(size[batch], half), np.minimum(size[other], half)
                at = np.arange(CHAIN)
                words = np.where(at < a[:, None], start[batch][:, None] + at, start[other][:, None] + at - a[:, None])
                length = a + b
                real = at < length[:, None]
                truth = np.where(at < a[:, None], label[batch][:, None], label[other][:, None])
                flat = words[real]
                taken = bytes_of[flat]
                edge = np.cumsum(taken) - taken
                here = np.arange(taken.sum()) + np.repeat(begin[flat] - edge, taken)
                scores = np.zeros((*real.shape, n), dtype=np.float32)
                scores[real] = model.emissions(grams[:, here], own[:, flat], edge)
                both, pairs = model.marginals(scores, length)
                wrong = both[real]
                wrong[np.arange(len(flat)), truth[real]] -= 1
                change = np.zeros((ROWS, n), dtype=np.float32)
                by_byte = np.repeat(wrong, taken, axis=0)
                for j in range(n):
                    for g in grams[:, here]:
                        change[:, j] += np.bincount(g, by_byte[:, j], ROWS)
                    for o in own[:, flat]:
                        change[:, j] += np.bincount(o, wrong[:, j], ROWS)
                squares += change ** 2
                model.weights -= rate * change / np.sqrt(squares)
                follows = real[:, 1:]
                seen = np.zeros((n, n), dtype=np.float32)
                np.add.at(seen, (truth[:, :-1][follows], truth[:, 1:][follows]), 1)
                step = pairs[follows].sum(axis=0) - seen
                steps += step ** 2
                model.transitions -= rate * step / np.sqrt(steps)
    return model


def train(docs: DataFrame, sample_rows: int = 1500, most_chars: int = 20_000) -> Chain:
    """Learn from ``docs`` (text, lang) with a known language.

    The sample is bounded: about ``sample_rows`` distinct texts, evenly over languages and at least one of each, chosen by
    a hash of the text. Of a longer text, its first ``most_chars`` characters are read. Rows with a null are left out.
    """
    docs = docs.select(F.substring(F.col("text").cast("string"), 1, most_chars).alias("text"), "lang")
    docs = docs.where("lang is not null and text <> ''").withColumn("draw", F.xxhash64("text", F.lit(9)))
    counts = docs.select("lang", "draw").distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")).collect()
    limit = F.lit(None).cast("long")
    for r in counts:
        share = min(1.0, sample_rows / len(counts) / r["n"])
        limit = F.when(F.col("lang") == r["lang"], max(r["least"], int(share * 2**64) - 2**63 - 1)).otherwise(limit)
    sample = docs.where(F.col("draw") <= limit).select("text", "lang").distinct().collect()
    sample.sort(key=lambda r: (r["text"], r["lang"]))
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def detect_languages(docs: DataFrame, model: Chain) -> DataFrame:
    """``docs`` with language and language_share, the mean probability of that language over the text's words.

    The language of a text that is null or has no letters is ``und``, with share 0. Columns of those names are replaced;
    all other columns and repeated rows stay as they are.
    """
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        names, shares = [], []
        for at, to, buf, offsets in texts(batch["text"]):
            w = find_words(buf, offsets, LETTER, lower=True)
            total = np.zeros((to - at, len(model.labels)))
            if len(w.start) and model.labels:
                scores = model.emissions(*_rows(w))
                start, size, text = _cut(w.first)
                for i in range(0, len(start), 4096):
                    part = slice(i, i + 4096)
                    both, _ = model.marginals(_padded(scores, start[part], size[part]), size[part])
                    both[np.arange(CHAIN) >= size[part][:, None]] = 0
                    np.add.at(total, text[part], both.sum(axis=1))
            words = np.diff(w.first)
            for t, n, x in zip(total, words.tolist(), batch["text"][at:to], strict=True):
                known = n > 0 and len(model.labels) and any(map(str.isalpha, x.as_py()))
                names.append(model.labels[int(t.argmax())] if known else "und")
                shares.append(float(min(t.max() / n, 1.0)) if known else 0.0)
        return {"language": pa.array(names, pa.string()), "language_share": pa.array(shares, pa.float64())}

    return add_columns(docs, run, "language string, language_share double")
