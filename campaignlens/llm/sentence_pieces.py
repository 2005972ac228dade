"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a model's parts: the normaliser's settings (a space
becomes ``▁``, one may be put before the text, and surplus ones dropped), the pieces,
and byte fallback, which spells a character without a piece as the ids of its UTF-8
bytes.  Composed with a text it gives a lattice; the encoding is the cheapest path
through it, sums of weights being compared (the tropical semiring).

In unigram models a piece weighs its negative score.  In BPE models, whose scores
are merge ranks, the weights lie between neighbouring pieces: infinite where the
merge rules would split the two pieces' text differently, else zero.  One path
remains, and either way the ids are those of the sentencepiece library (but for
unigram paths of equal cost).
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import SLICE, Cache, make_room, map_rows

SPACE = "▁"


class Pieces:
    """Pieces of a SentencePiece model file: ``costs`` by text, ``ids`` by text, ids of bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = SentencePieceProcessor(model_file=model_file)
        settings = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        rules = settings.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces or settings.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{model_file} rewrites characters or puts spaces after words, which is not supported")
        #: What is put before a text, and whether only single spaces within it count.
        self.prefix, self.single_spaces = SPACE if rules.add_dummy_prefix else "", rules.remove_extra_whitespaces
        every = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.costs = {self.texts[i]: -model.get_score(i) for i in plain}
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        #: Merge ranks, in BPE models only.  Costs then follow Zipf's law: a piece is as rare as its rank is high.
        self.ranks = dict(self.costs) if all(cost == int(cost) for cost in self.costs.values()) else None
        if self.ranks:
            self.costs = {text: math.log(rank + 2) for text, rank in self.ranks.items()}
        #: The library's penalty for a character without a piece.
        self.fallback_cost = max(self.costs.values(), default=0.0) + 10.0
        self.longest = max(map(len, self.ids), default=0)

        # Where no piece goes on from a word to a space, from a letter to a mark or past a line's end,
        # the parts can be encoded one by one.
        space, mark, letter = SPACE, ".,;:!?%&*$#|", "A-Za-zÀ-ÖØ-öø-ÿ"
        crossing = re.compile(f"(?s)[^{space}]{space}|[{letter}][{mark}]|\n.|.\n")
        whole = any(map(crossing.search, self.ids))
        self.words = re.compile("(?s).+" if whole else f"{space}*[^{space}]+|{space}+")
        self.parts = re.compile("(?s).+" if whole else f"{space}*[{letter}]+(?=[{mark}\n])|\n|{space}*[^{space}\n]+|{space}+")

    @cached_property
    def endings(self) -> dict:
        """Pieces as nested characters from their end, with (cost, id) at ``""`` where one is complete."""
        root: dict = {}
        for text, i in self.ids.items():
            node = root
            for character in reversed(text):
                node = node.setdefault(character, {})
            node[""] = self.costs[text], i
        return root

    @cached_property
    def beginnings(self) -> dict:
        """Pieces as nested characters, with (length, id) of all that are complete by then at ``""``."""
        root: dict = {}
        for text, i in sorted(self.ids.items()):
            node, before = root, ()
            for character in text:
                # A character without a piece of its own is spelled in bytes, which -1 stands for.
                before = node.get("", before) if node is not root else () if character in self.ids else ((1, -1),)
                node = node.setdefault(character, {})
            node[""] = *before, (len(text), i)
        return root

    def fallback(self, character: str) -> tuple[int, ...]:
        """Ids for a character by its bytes, or the unknown id in models without bytes."""
        return tuple(self.bytes[b] for b in character.encode()) if self.bytes else (self.unknown,)

    def options(self, word: str, start: int) -> list[tuple[int, int]]:
        """Length and id of every piece that ``word`` has at ``start``, the longest last."""
        node, found = self.beginnings, None
        for character in word[start : start + self.longest]:
            node = node.get(character)
            if node is None:
                break
            found = node.get("", found)
        return list(found) if found else [(1, -1)]

    def normalise(self, text: str) -> str:
        if self.single_spaces:
            text = re.sub(" +", " ", text.lstrip(" ")).rstrip(f" {SPACE}")
        return self.prefix + text.replace(" ", SPACE) if text else ""

    def split(self, text: str, parts: bool = True) -> list[str]:
        """The words of a text once normalised, each with the spaces before it, and by default without marks."""
        return (self.parts if parts else self.words).findall(self.normalise(text))


@lru_cache(maxsize=2)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def merge_steps(model: Pieces, piece: int) -> tuple[list[float], list[str], list[str]]:
    """How the merge rules build a piece: the rank of each merge, and the first and last part before it.

    A last entry of infinite rank has the parts that remain.
    """
    parts, ranks, firsts, lasts = list(model.texts[piece]), [], [], []
    while True:
        joined = ((model.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        rank, at = min(joined, default=(math.inf, 0))
        ranks.append(rank)
        firsts.append(parts[0])
        lasts.append(parts[-1])
        if rank == math.inf:
            return ranks, firsts, lasts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def merges_apart(model: Pieces, steps: dict[int, tuple], left: int, right: int) -> bool:
    """Whether the merge rules split the text of two pieces into just these two.

    They do if both pieces are complete before any merge joins the last part of one
    and the first of the other.  The lowest rank merges first, the leftmost of equal ones.
    """
    (left_ranks, _, lasts), (right_ranks, firsts, _) = steps[left], steps[right]
    if lasts[-1] != model.texts[left] or firsts[-1] != model.texts[right]:
        return False
    i = j = 0
    while True:
        across, a, b = model.ranks.get(lasts[i] + firsts[j], math.inf), left_ranks[i], right_ranks[j]
        if across < a and across <= b:
            return False
        if a == b == math.inf:
            return True
        if a <= b:
            i += 1
        else:
            j += 1


def merge_table(model: Pieces) -> Cache:
    """Whether the merge rules keep two neighbouring pieces apart, by pair."""
    steps = Cache(lambda piece: merge_steps(model, piece))
    return Cache(lambda pair: merges_apart(model, steps, *pair), 200_000)


def cheapest_path(model: Pieces, word: str) -> list[int]:
    """Ids of the path with the least sum of piece costs, found from left to right."""
    best, came = [0.0], [(0, ())]
    for end in range(1, len(word) + 1):
        least, step = math.inf, None
        if word[end - 1] not in model.ids:
            least, step = best[end - 1] + model.fallback_cost, (end - 1, model.fallback(word[end - 1]))
        node = model.endings
        for start in range(end - 1, -1, -1):
            node = node.get(word[start])
            if node is None:
                break
            if (out := node.get("")) and best[start] + out[0] < least:
                least, step = best[start] + out[0], (start, (out[1],))
        best.append(least)
        came.append(step)
    path, at = [], len(word)
    while at:
        at, ids = came[at]
        path.append(ids)
    return [i for ids in reversed(path) for i in ids]


def finite_path(model: Pieces, word: str, apart: dict[tuple[int, int], bool]) -> list[int]:
    """Ids of the only path whose neighbours all stand apart, searched depth first from the longest pieces.

    All other paths cost infinitely much, so the first one found is the cheapest, and most places need no visit.
    """
    size, dead = len(word), set()
    ends, path, left = [0], [-1], [model.options(word, 0)]
    while (start := ends[-1]) < size:
        last, options = path[-1], left[-1]
        while options:
            length, piece = options.pop()
            if start + length not in dead and (last < 0 or piece < 0 or apart[last, piece]):
                ends.append(start + length)
                path.append(piece)
                left.append(model.options(word, start + length))
                break
        else:
            dead.add(ends.pop())
            path.pop()
            left.pop()
    if min(path[1:]) >= 0:
        return path[1:]
    return [i for end, piece in zip(ends[1:], path[1:], strict=True) for i in ((piece,) if piece >= 0 else model.fallback(word[end - 1]))]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids."""
    model = pieces(model_file)
    apart = merge_table(model)
    path = (lambda word: finite_path(model, word, apart)) if model.ranks else (lambda word: cheapest_path(model, word))

    def ids(word: str) -> bytes:
        parts = model.parts.findall(word)
        return np.array(path(word), "<i4").tobytes() if len(parts) == 1 else b"".join(map(found.__getitem__, parts))

    found = Cache(ids, 200_000)
    return lambda text: np.frombuffer(b"".join(map(found.__getitem__, model.split(text, parts=False))), "<i4")


@lru_cache(maxsize=2)
def decoder(model_file: str) -> Callable[[pa.Array], str]:
    """A function from ids to their text; broken byte sequences read as U+FFFD, control ids as nothing."""
    model = pieces(model_file)
    out = [b""] * len(model.texts)
    for text, i in model.ids.items():
        out[i] = text.replace(SPACE, " ").encode()
    for byte, i in model.bytes.items():
        out[i] = bytes([byte])
    out[model.unknown] = " ⁇ ".encode()
    table = pa.array(out, pa.large_binary())

    def text(ids: pa.Array) -> str:
        # The values of a binary array lie one after another: they are the text.
        _, ends, values = table.take(ids).buffers()
        size = int(np.frombuffer(ends, np.int64, len(ids) + 1)[-1]) if len(ids) else 0
        return (values[:size].to_pybytes() if size else b"").decode(errors="replace").removeprefix(model.prefix and " ")

    return text


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text; NULL and empty texts have no ids.

    Executors open ``model_file`` at the same path.  Repeated rows stay; other
    columns are ignored.
    """
    return map_rows(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        lambda ids, texts: (ids, list(map(encoder(model_file), texts))),
        "doc_id long, token_ids array<int>",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and their ``text``.

    The text is the encoded one once normalised, but for ``▁``, which reads as a space.
    NULL ids give an empty text.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        for batch in (batch.slice(i, SLICE) for batch in batches for i in range(0, len(batch), SLICE)):
            found = [decoder(model_file)(ids.values if ids.is_valid else pa.array([], pa.int32())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["doc_id", "token_ids", "text"])

    ids = encoded.select(F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>"))
    return ids.mapInArrow(texts, "doc_id long, token_ids array<int>, text string")


def encode_and_check(docs: DataFrame, model_file: str) -> DataFrame:
    """What :func:`decode` gives for :func:`encode`, in one pass and one Python worker for each task."""

    def both(ids, texts):
        tokens = list(map(encoder(model_file), texts))
        return ids, tokens, [decoder(model_file)(pa.array(t, pa.int32())) for t in tokens]

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_rows(docs, both, "doc_id long, token_ids array<int>, text string")
