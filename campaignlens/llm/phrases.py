"""Mine phrases: words that follow each other more often than their own frequencies explain.

This is set-oriented mining (SETM).  A relation holds an occurrence of each frequent phrase
of some length by piece of text and position, in this order.  Joining it with itself at
adjacent positions gives the occurrences of phrases one word longer.  These are grouped and
counted, and only those of frequent groups go on to the next length.

The relation is stored in blocks, each with the occurrences of many texts of one language as
an array in order: position ``i`` has the number of the phrase that starts there, or 0 at the
end of a piece and where no frequent phrase starts.  Adjacent rows are thus neighbours, and
the merge join reads a block once.  Groups are counted within blocks first, so even the most
frequent word is only one entry for each block; these entries are dealt out by their key,
packed, and added up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import stage, utf8

#: What ends a piece of text becomes a word of its own, which no text has then.
ENDS = b".,;:!?\n\v\f\r"
TO_END = bytes.maketrans(ENDS, b"." * len(ENDS))

#: A row is a block (``occurrences``, their number ``n``) or its groups of one part (``groups``, ``words``).
RELATION = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("occurrences", pa.binary()), ("n", pa.int64()),
    ("part", pa.int64()), ("groups", pa.binary()), ("words", pa.binary()),
])
RELATION_DDL = "block long, lang string, occurrences binary, n long, part long, groups binary, words binary"
#: A row is a frequent phrase, or the numbers of those that a block has (``kept``).
COUNTED = pa.schema([
    ("of_block", pa.int64()), ("kept", pa.binary()), ("phrase", pa.int64()), ("lang", pa.string()),
    ("word", pa.string()), ("head", pa.int64()), ("tail", pa.int64()), ("a", pa.int64()),
])
COUNTED_DDL = "of_block long, kept binary, phrase long, lang string, word string, head long, tail long, a long"


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).tobytes(), 1)


def expand(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def table(schema: pa.Schema, **columns) -> pa.Table:
    size = len(next(iter(columns.values())))
    return pa.table([pa.array(columns.get(f.name, [None] * size), f.type) for f in schema], schema=schema)


class Numbers(dict):
    """Numbers words from 1 as they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def block_rows(block: int, lang: str, found: np.ndarray, part: np.ndarray, groups: np.ndarray, words: list[bytes] | None = None) -> pa.Table:
    """A block and its groups, whose columns end with their number in the block and their count."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    dealt = [order[start:end] for start, end in zip(edges, edges[1:], strict=False)]
    texts = [zstandard.compress(b"\n".join(map(words.__getitem__, here.tolist())), 1) if words else None for here in dealt]
    whole = table(RELATION, block=[block], lang=[lang], occurrences=[squeeze(found)], n=[int(np.count_nonzero(found))])
    return pa.concat_tables([whole, table(
        RELATION, block=[block] * len(dealt), lang=[lang] * len(dealt), part=part[[here[0] for here in dealt]] if dealt else [],
        groups=[squeeze(groups[:, here]) for here in dealt], words=texts,
    )])


def word_occurrences(docs: DataFrame, block_words: int, parts: int) -> DataFrame:
    """The first relation: every word, numbered within its block."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        size, block = 0, TaskContext.get().partitionId() << 24

        def close() -> Iterator[pa.RecordBatch]:
            for i, (lang, (numbers, found)) in enumerate(held.items()):
                found, words = np.concatenate(found), list(numbers)[1:]
                part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts
                groups = np.stack([np.arange(1, len(numbers)), np.bincount(found, minlength=len(numbers))[1:]])
                yield from block_rows(block + i, lang, found, part, groups, words).to_batches()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().lower().translate(TO_END).replace(b".", b" . ").split()
                numbers, found = held.setdefault(lang, (Numbers(), []))
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                found.append(np.zeros(1, np.int32))
                size += len(words) + 1
                if size >= block_words:
                    yield from close()
                    block, size, held = block + len(held), 0, {}
        yield from close()

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8("text")).mapInArrow(write, RELATION_DDL)


def count_groups(found: DataFrame, least: int) -> DataFrame:
    """The phrases that occur at least ``least`` times, numbered anew, and where blocks have them."""

    def count_words(part: int, rows: pa.Table) -> pa.Table:
        total: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        blocks = []
        for block, lang, groups, words in zip(*(rows[c] for c in ("block", "lang", "groups", "words")), strict=True):
            numbers, counts = expand(groups.as_py()).reshape(2, -1)
            blocks.append((block.as_py(), lang.as_py(), numbers, zstandard.decompress(words.as_py()).split(b"\n")))
            here = total[lang.as_py()]
            for word, n in zip(blocks[-1][3], counts.tolist(), strict=True):
                here[word] += n
        frequent = [(lang, word, n) for lang, words in total.items() for word, n in words.items() if n >= least]
        phrase = {key[:2]: part + i for i, key in enumerate(frequent, 1)}
        kept = []
        for block, lang, numbers, words in blocks:
            new = np.array([phrase.get((lang, word), 0) for word in words])
            kept.append((block, squeeze(np.stack([numbers, new])[:, new > 0])))
        langs, words, counts = zip(*frequent, strict=True) if frequent else ([], [], [])
        phrases = table(COUNTED, phrase=list(phrase.values()), lang=langs, word=[word.decode() for word in words], a=counts)
        return pa.concat_tables([phrases, table(COUNTED, of_block=[b for b, _ in kept], kept=[k for _, k in kept])])

    def count_pairs(part: int, rows: pa.Table) -> pa.Table:
        packed = [expand(groups.as_py()).reshape(4, -1) for groups in rows["groups"]]
        head, tail, numbers, counts = np.concatenate(packed, axis=1)
        order = np.lexsort((tail, head))
        starts = np.flatnonzero((np.diff(head[order], prepend=-1) != 0) | (np.diff(tail[order], prepend=-1) != 0))
        total = np.add.reduceat(counts[order], starts)
        often = total >= least
        phrase = np.where(often, part + np.cumsum(often), 0)
        new = np.empty(len(order), np.int64)
        new[order] = np.repeat(phrase, np.diff(starts, append=len(order)))
        kept, done = [], 0
        for groups in packed:
            here = slice(done, done + groups.shape[1])
            kept.append(squeeze(np.stack([numbers[here], new[here]])[:, new[here] > 0]))
            done = here.stop
        first = order[starts[often]]
        phrases = table(COUNTED, phrase=phrase[often], head=head[first], tail=tail[first], a=total[often])
        return pa.concat_tables([phrases, table(COUNTED, of_block=rows["block"].combine_chunks(), kept=kept)])

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        return (count_pairs if rows["words"][0].as_py() is None else count_words)(key[0].as_py() << 32, rows)

    groups = found.where("part IS NOT NULL").select("part", "block", "lang", "groups", "words")
    return groups.groupBy("part").applyInArrow(count, COUNTED_DDL)


def extend(found: DataFrame, counted: DataFrame, parts: int) -> DataFrame:
    """The relation of phrases one word longer than those of ``found``, from its frequent groups alone."""

    def join(blocks: pa.Table, kept: pa.Table) -> pa.Table:
        old = expand(blocks["occurrences"][0].as_py())
        numbers, phrase = np.concatenate([np.zeros((2, 1), np.int64), *(expand(k.as_py()).reshape(2, -1) for k in kept["kept"])], axis=1)
        new = np.zeros(int(max(old.max(), numbers.max())) + 1, np.int64)
        new[numbers] = phrase
        phrases = new[old]
        at = np.flatnonzero((phrases[:-1] != 0) & (phrases[1:] != 0))
        head, tail = phrases[at], phrases[at + 1]
        order = np.lexsort((tail, head))
        starts = np.flatnonzero((np.diff(head[order], prepend=-1) != 0) | (np.diff(tail[order], prepend=-1) != 0))
        counts = np.diff(starts, append=len(at))
        longer = np.zeros(len(old), np.int64)
        longer[at[order]] = np.repeat(np.arange(1, len(starts) + 1), counts)
        head, tail = head[order[starts]], tail[order[starts]]
        part = (head * 31 + tail) % parts
        groups = np.stack([head, tail, np.arange(1, len(starts) + 1), counts])
        return block_rows(blocks["block"][0].as_py(), blocks["lang"][0].as_py(), longer, part, groups)

    blocks = found.where("part IS NULL").select("block", "lang", "occurrences")
    kept = counted.where("of_block IS NOT NULL").select("of_block", "kept")
    return blocks.groupBy("block").cogroup(kept.groupBy("of_block")).applyInArrow(join, RELATION_DDL)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int = 2000, block_words: int = 1 << 20) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``longest`` words that occur at least ``least`` times.

    ``docs`` has ``text`` and ``lang``.  Texts are lower-cased (A-Z) and end a piece at each of ``.,;:!?`` and
    line end; words are separated by spaces and tabs, and phrases lie within pieces.  Everything is counted by language.

    A phrase can be cut in two in several places; with ``a``, ``l`` and ``r`` the occurrences of the phrase and both
    parts, a cut scores a million times ``a * a / (l * r)``, rounded down, and the lowest cut counts (of equal ones the
    first).  Phrases are left out if a longer one contains them in at least ``covered`` percent of their occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, ranked
    by score, then ``a``, then phrase.  NULL texts have no words and a NULL language is ``und``.  Repeated rows count
    again; other columns are ignored.  Counts may reach 10^12.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stage(word_occurrences(docs, block_words, parts), "phrases")
    totals = found.groupBy("lang").agg(F.sum("n").alias("n"))
    lengths = []
    for length in range(1, longest + 1):
        counted = stage(count_groups(found, least), "phrases")
        named = counted.where("phrase IS NOT NULL")
        if length == 1:
            named = named.selectExpr("phrase", "lang", "word AS text", "word AS last", "a", "CAST(array() AS ARRAY<BIGINT>) AS heads", "CAST(array() AS ARRAY<BIGINT>) AS tails")
        else:
            # A longer phrase is its head and the last word of its tail; their cuts are its cuts but one.
            head = lengths[-1].selectExpr("phrase AS head", "lang", "text AS head_text", "heads || array(a) AS heads")
            tail = lengths[-1].selectExpr("phrase AS tail", "last", "array(a) || tails AS tails")
            named = named.drop("lang").join(head, "head").join(tail, "tail")
            named = stage(named.selectExpr("phrase", "lang", "concat(head_text, ' ', last) AS text", "last", "a", "heads", "tails", "head", "tail"), "phrases")
        lengths.append(named)
        if length < longest:
            found = stage(extend(found, counted, parts), "phrases")

    wide = "CAST({} AS DECIMAL(15,0))".format
    score = f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})"
    phrases = []
    for i, named in enumerate(lengths[1:], 1):
        if i + 1 < longest:
            inside = lengths[i + 1].selectExpr("explode(array(head, tail)) AS phrase", "a AS longer").groupBy("phrase").agg(F.max("longer").alias("longer"))
            named = named.join(inside, "phrase", "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
        phrases.append(named.select("phrase", "lang", "text", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "parts")))
    scored = (
        reduce(DataFrame.union, phrases)
        .selectExpr("lang", "text", "a", "cut", "parts.heads AS l", "parts.tails AS r")
        .selectExpr("lang", "text AS phrase", "a", f"struct({score} AS score, cut, l, r) AS lowest")
        .groupBy("lang", "phrase", "a")
        .agg(F.min("lowest").alias("lowest"))
        .selectExpr("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    ranked = scored.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank").where(f"rank <= {best}")
    return ranked.join(totals, "lang").selectExpr("lang", "CAST(rank AS BIGINT) AS rank", "phrase", "a", "l", "r", "n", "score")
