"""Identify the languages of texts, and of the parts of texts that mix several.

Every word gets a score for each language from its letters and runs of letters.  The
word's script narrows the languages first: those hardly ever written in it are out.  A
text's labels are then the best path through its words (Viterbi's algorithm), where each
change of language costs a penalty, so a stray word does not make a span of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import map_rows

#: Code points that may be letters; the last one is none.
POINTS = 0x40000
#: First code points of the scripts' main blocks; Latin comes first and Han is what follows Kana.  The last begins "others".
SCRIPTS = [
    0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00, 0xD80, 0xE00,
    0xE80, 0xF00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x13A0, 0x1780, 0x1800, 0x18B0, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0,
]
#: Blocks that continue the script of an earlier one: further Latin, Greek and Hangul letters.
SAME_SCRIPT = {0x1E00: 0, 0x1F00: 0x370, 0xAC00: 0x1100}
#: Features are runs of up to so many letters.
SIZES = 4
FEATURES = 1 << 16
#: A script in which less than this share of a language's letters is written is not the language's.
LEAST_SHARE = 0.01
EXCLUDED = -50.0
#: By how much a single word may speak against a language of its script.
MOST_EVIDENCE = 8.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter or mark, 0 for all else; and whether it is a letter."""
    lower, letter = np.zeros(POINTS, np.uint32), np.zeros(POINTS, bool)
    for point in range(POINTS - 1):
        character = chr(point)
        letter[point] = character.isalpha()
        if letter[point] or unicodedata.category(character)[0] == "M":
            small = character.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    return lower, letter


def script_of(letters: np.ndarray) -> np.ndarray:
    found = np.searchsorted(SCRIPTS, letters, side="right") - 1
    main = np.arange(len(SCRIPTS))
    for start, first in SAME_SCRIPT.items():
        main[SCRIPTS.index(start)] = SCRIPTS.index(first)
    return main[found]


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters, 0 for what lies between words and at both ends; starts and ends of the words."""
    lower, letter = letter_tables()
    points = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), POINTS - 1)
    codes = np.concatenate([[0], lower[points], [0]]).astype(np.uint64)
    edges = np.flatnonzero(np.diff((codes != 0).astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    if len(starts) and not letter[points].any():
        return codes, starts[:0], ends[:0]
    return codes, starts, ends


def features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in or just after a word, and a feature of each size for the letters of the word that end there."""
    at = np.flatnonzero((codes != 0) | (np.roll(codes, 1) != 0))
    found, mixed, inside = np.empty((SIZES, len(at)), np.int64), np.zeros(len(at), np.uint64), np.uint64(1)
    for i in range(SIZES):
        letter = codes[at - i] * inside  # 0 from the word's beginning on
        mixed = (mixed ^ letter) * np.uint64(0x9E3779B97F4A7C15)
        found[i] = mixed >> np.uint64(48)
        inside = letter != 0 if i else np.uint64(1)
    return at, found


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  #: by feature and language
    scripts: np.ndarray  #: by script and language
    penalty: float

    def word_scores(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """By word and language."""
        scores = np.zeros((len(starts), len(self.languages)))
        at, found = features(codes)
        word = np.searchsorted(at, starts)
        step = max(1, (1 << 20) // len(self.languages))
        for i in range(0, len(at), step):  # long texts in pieces
            here = slice(max(0, np.searchsorted(word, i, side="right") - 1), np.searchsorted(word, i + step))
            sums = sum(self.weights[feature] for feature in found[:, i : i + step])
            scores[here] += np.add.reduceat(sums, np.maximum(word[here] - i, 0))
        scores = np.maximum(scores, scores.max(axis=1, keepdims=True) - MOST_EVIDENCE)
        return scores + self.scripts[script_of(codes[starts].astype(np.int64))]

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word."""
        total = scores.sum(axis=0)
        best = int(np.argmax(total))
        gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
        if (gain - np.minimum.accumulate(gain)).max() <= self.penalty / 2:
            return np.full(len(scores), best)  # no stretch of words is worth a change
        # One word after the other, in plain lists: languages are few, and words many.
        rows = scores.tolist()
        last, came = rows[0], []
        for row in rows[1:]:
            top = max(last)
            changed = top - self.penalty
            came.append((last.index(top), [total < changed for total in last]))
            last = [(changed if total < changed else total) + score for total, score in zip(last, row, strict=True)]
        path = [last.index(max(last))]
        for top, change in reversed(came):
            path.append(top if change[path[-1]] else path[-1])
        return np.array(path[::-1])

    def label(self, text: str) -> tuple[str, float, list[dict]]:
        """The language with most letters, their share, and the spans of all languages."""
        codes, starts, ends = words_of(text)
        if not len(starts) or not self.languages:
            return UNKNOWN, 0.0, []
        path = self.best_path(self.word_scores(codes, starts))
        letters = np.bincount(path, ends - starts, len(self.languages))
        change = np.flatnonzero(np.diff(path, prepend=-1))
        spans = zip(path[change], starts[change] - 1, ends[np.append(change[1:], len(path)) - 1] - 1, strict=True)
        best = int(np.argmax(letters))
        return self.languages[best], float(letters[best] / letters.sum()), [
            {"lang": self.languages[i], "start": int(a), "end": int(b)} for i, a, b in spans
        ]


def train(labelled: DataFrame, rows_per_language: int = 3000, penalty: float = 12.0) -> Model:
    """Count letters and runs of letters by language in about ``rows_per_language`` texts of each.

    ``labelled`` has ``text`` and ``lang``; rows where one is NULL are left out.  The texts are chosen by
    their hash and counted where they are; only the counts are brought together, at most 65,571 for a language.
    """
    rows = labelled.select("text", "lang").dropna()
    sizes = rows.groupBy("lang").count()  # a row for each language
    chosen = rows.join(F.broadcast(sizes), "lang").where(f"pmod(xxhash64(text, 7), count) < {rows_per_language}").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes, starts, _ = words_of(text)
                if len(starts):
                    counts = found.setdefault(lang, np.zeros(FEATURES + len(SCRIPTS), np.int64))
                    np.add.at(counts, features(codes)[1].ravel(), 1)
                    counts[FEATURES:] += np.bincount(script_of(codes[codes != 0].astype(np.int64)), minlength=len(SCRIPTS))
        for lang, counts in found.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(some), "feature": some, "n": counts[some]})

    totals = chosen.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(totals["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    counts[totals["feature"].to_numpy(), [place[lang] for lang in totals["lang"].to_pylist()]] = totals["n"].to_numpy()
    shares = counts[:FEATURES] / np.maximum(1, counts[:FEATURES].sum(axis=0))
    weights = np.log(shares + 1e-6) / SIZES
    written = counts[FEATURES:] / np.maximum(1, counts[FEATURES:].sum(axis=0)) >= LEAST_SHARE
    scripts = np.where(written | ~written.any(axis=1, keepdims=True), 0.0, EXCLUDED)
    return Model(languages, (weights - weights.mean(axis=1, keepdims=True) if languages else weights).astype(np.float32), scripts, penalty)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Per document its ``doc_id``, main ``lang``, the share of its letters in it (``score``) and ``spans``.

    Spans are (``lang``, ``start``, ``end``) in code points, end exclusive, from a first word to a last one.
    NULL texts and those without a letter are ``und`` with score 0 and no spans, as are all texts for a model
    without languages.  Texts count as a whole, however long.  Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB for each language

    def label(ids, texts):
        return ids, *(zip(*map(shared.value.label, texts), strict=True) if texts else [[]] * 3)

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")),
        label,
        "doc_id long, lang string, score double, spans array<struct<lang: string, start: int, end: int>>",
    )
