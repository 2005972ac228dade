"""Score texts for toxicity with a string-kernel support vector machine.

Words are compared by their common subsequences of three letters, gaps allowed but
discounted, so an insult is still recognised with letters or marks inserted.  The
kernel is approximated from a few landmark words (Nyström's method).  A linear
machine on such features is a weighted sum over the landmarks' subsequences; these
weights are added up once, which makes scoring a text a matter of table look-ups.

Labels belong to whole texts, most words of a toxic text being harmless.  So training
first finds the few words that explain most toxic texts and are rare in others.  Then it
does so again with what the machine has learnt, and with harmless words that look like
insults as counterexamples.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import map_rows

#: Letters a-z are 1 to 26; those of all scripts else are spread over five codes; 0 ends a word.
LETTERS = 32
#: Code points that may be letters; the last one is none.
POINTS = 0x40000
DECAY = 0.6
#: Distances between a subsequence's letters: up to three letters may be inserted.
GAPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
WITNESSES = 3


def letter_table() -> np.ndarray:
    """Codes by code point: 255 for marks and digits, which are dropped."""
    table = np.full(POINTS, 255, np.uint8)
    for point in range(POINTS):
        letter = chr(point).lower()[0]
        if letter.isspace():
            table[point] = 0
        elif "a" <= letter <= "z":
            table[point] = ord(letter) - 96
        elif letter.isalpha():
            table[point] = 27 + ord(letter) % 5
    return table


TABLE = letter_table()


def letters_of(text: str) -> np.ndarray:
    """A text as letter codes with a 0 before and after each word; letters written apart are joined."""
    codes = TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), POINTS - 1)]
    codes = np.concatenate([[0], codes[codes != 255], [0]]).astype(np.int32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    space = np.flatnonzero(codes == 0)
    single = np.diff(space) == 2
    return np.delete(codes, space[1:-1][single[:-1] & single[1:]])


def subsequences(codes: np.ndarray):
    """For every gap pattern: where it fits in a word, the subsequence there and its discount.

    The ends of a word count as letters: a stem and the words formed from it are told apart by them.
    """
    ends = np.cumsum(codes == 0)
    for a, b in GAPS:
        if len(codes) > a + b:
            at = np.flatnonzero(ends[: -a - b] == ends[a + b - 1 : -1])
            yield at, (codes[at] * LETTERS + codes[at + a]) * LETTERS + codes[at + a + b], DECAY ** (a + b - 2)


def norms(lengths: np.ndarray) -> np.ndarray:
    """Sizes of the words' subsequence vectors by word length."""
    return np.sqrt(sum(np.maximum(0, lengths + 2 - a - b) * DECAY ** (2 * (a + b - 2)) for a, b in GAPS) + 1.0)


def word_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's sum for every word."""
    sums = np.zeros(len(codes))
    for at, found, discount in subsequences(codes):
        sums[at] += weights[found] * discount
    starts = np.flatnonzero(codes == 0)
    return np.add.reduceat(sums, starts)[:-1] / norms(np.diff(starts) - 1)


def vectors(words: list[bytes]) -> np.ndarray:
    """Words (of letter codes) as dense subsequence vectors."""
    out = np.zeros((len(words), LETTERS**3), np.float32)
    for row, word in zip(out, words, strict=True):
        for _, found, discount in subsequences(np.frombuffer(b"\0" + word + b"\0", np.uint8).astype(np.int32)):
            np.add.at(row, found, discount)
        row /= norms(np.array(len(word)))
    return out


def descend(features: np.ndarray, slope, penalty: float, steps: int = 400) -> np.ndarray:
    """Minimise a loss of ``features @ w`` with gradient ``slope``, by accelerated descent."""
    w = ahead = np.zeros(features.shape[1])
    rate = 1.0 / (np.linalg.norm(features, 2) ** 2 + penalty)
    for step in range(steps):
        after = ahead - rate * (features.T @ slope(features @ ahead) + penalty * ahead)
        ahead = after + step / (step + 3) * (after - w)
        w = after
    return w


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        """A text's highest word scores, and the share of the words that score above zero."""
        scores = word_scores(letters_of(text), self.weights) + self.bias
        top = np.sort(np.concatenate([scores, np.full(WITNESSES, -1.5)]))[::-1][:WITNESSES]
        return np.array([*np.clip(top, -1.5, 1.5), np.sum(scores > 0) / (len(scores) + 20.0), 1.0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.evidence(text) @ self.calibration))))


def culprits(documents: list[list[bytes]], clean: Counter, known: dict[bytes, float], steps: int = 30) -> Counter:
    """How many of the toxic ``documents`` each word explains.

    Every document counts once, shared out among its words.  A word gets the more of it, the more of the others it
    explains and the fewer ``clean`` texts have it, so the shares gather on few words.  ``known`` are scores to start from.
    """
    words = sorted({w for document in documents for w in document})
    place = {w: i for i, w in enumerate(words)}
    which = np.array([place[w] for document in documents for w in set(document)], int)
    owner = np.repeat(np.arange(len(documents)), [len(set(document)) for document in documents])
    doubt = 1.0 + np.array([clean[w] for w in words])
    share = np.exp([4.0 * known.get(w, 0.0) for w in words]) / doubt
    for _ in range(steps):
        total = np.bincount(owner, share[which], len(documents))
        explained = np.bincount(which, share[which] / total[owner], len(words))
        share = np.maximum(explained / doubt, 1e-9)
    return Counter(dict(zip(words, explained.tolist(), strict=True)))


def fit(texts: list[str], toxic: list[int], landmarks: int = 256, rounds: int = 3) -> Model:
    """Train on labelled texts; with one label only, every text scores its share (0 or 1, softened)."""
    labels = np.array(toxic, bool)
    share = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    constant = Model(np.zeros(LETTERS**3), -1.0, np.array([0.0] * (WITNESSES + 1) + [share]))
    documents = [[w for w in letters_of(t).astype(np.uint8).tobytes().split(b"\0") if len(w) > 2] for t in texts]
    clean = Counter(w for words, bad in zip(documents, labels, strict=True) if not bad for w in set(words))
    suspects = [words for words, bad in zip(documents, labels, strict=True) if bad and words]
    if not suspects or labels.all():
        return constant

    harmless = list(dict.fromkeys([w for w, _ in clean.most_common(2000)] + sorted(clean, key=hash_order)[:4000]))
    every = sorted(clean.keys() | {w for words in suspects for w in words})
    joined = np.frombuffer(b"\0" + b"\0".join(every) + b"\0", np.uint8).astype(np.int32)
    known: dict[bytes, float] = {}
    for _ in range(rounds):
        explained = culprits(suspects, clean, known)
        guilty = sorted((w for w, n in explained.items() if n >= 0.5), key=lambda w: (-explained[w], w))[:1500]
        guilty = guilty or [max(explained, key=lambda w: (explained[w], w))]
        words = guilty + [w for w in harmless if w not in set(guilty)]
        y = np.where(np.arange(len(words)) < len(guilty), 1.0, -1.0)
        marks = vectors(guilty[: landmarks // 2] + harmless[: landmarks // 2])
        values, axes = np.linalg.eigh((marks @ marks.T).astype(float))
        root = axes / np.sqrt(np.maximum(values, 1e-3))
        near = np.concatenate([vectors(words[i : i + 500]) @ marks.T for i in range(0, len(words), 500)]) @ root
        near = np.hstack([near, np.ones((len(words), 1))])
        care = np.ones(len(words))
        care[: len(guilty)] = [explained[w] for w in guilty]  # a word matters as much as it explains
        care[: len(guilty)] *= max(1.0, (y < 0).sum() ** 0.5 * len(guilty) ** 0.5 / care[: len(guilty)].sum())
        scaled = near * np.sqrt(care)[:, None]
        w = descend(scaled, lambda m, y=y, c=np.sqrt(care): -c * y * np.maximum(0, 1 - y * m / c), 1.0)
        model = Model(marks.T @ (root @ w[:-1]), float(w[-1]), np.zeros(WITNESSES + 2))
        known = dict(zip(every, (word_scores(joined, model.weights) + model.bias).tolist(), strict=True))
        # Next time, harmless words that look like insults come first.
        alike = sorted((w for w in clean if known[w] > -0.5 and clean[w] > explained[w]), key=lambda w: (-known[w] * clean[w] ** 0.5, w))
        harmless = list(dict.fromkeys(alike[:1000] + harmless))
    evidence = np.array([model.evidence(t) for t in texts])
    # A missed toxic text costs as much as two false alarms.
    cost = np.where(labels, 2.0, 1.0)
    root = np.sqrt(cost)
    model.calibration = descend(evidence * root[:, None], lambda m: root * (1 / (1 + np.exp(-m / root)) - labels), 0.05, 4000)
    return model


def hash_order(word: bytes) -> int:
    import zlib

    return zlib.crc32(word)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 4000) -> Model:
    """Fit on the texts of at most ``most_rows`` labels, chosen by a hash of their ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The labels are chosen
    first, so no more texts than these are moved.  NULL texts and labels are left out.
    """
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    texts, toxic = zip(*sorted(map(tuple, rows)), strict=True) if rows else ([], [])
    return fit(list(texts), list(toxic))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every text, from its words alone.

    NULL and empty texts are scored as texts without words.  Repeated rows stay; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB, whatever the data
    return map_rows(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        lambda ids, texts: (ids, list(map(shared.value.score, texts))),
        "doc_id long, score double",
    )
