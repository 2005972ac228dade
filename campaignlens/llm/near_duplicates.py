"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by *pigeonring*
filtering.  Cut 64 bits into a ring of ``2k + 1`` segments, ``k`` being the
largest distance.  If two fingerprints differ in at most ``k`` bits, then from
some segment on, the differences of the first, the first two, the first three
segments (and so on round the ring) stay within a proportional share of ``k``.
The share of the first two is below one bit, so those two segments are equal:
they are the join key.  The longer chains prune candidates before all 64 bits
are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.components import connected_components
from campaignlens.llm.texts import map_rows, signed, stage, utf8


def simhash(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text: bits that over half the shingle hashes have."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[i : i + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def chains(max_bits: int) -> list[list[int]]:
    """Per starting segment, the bit masks of the first one, two, ... segments round the ring."""
    n = 2 * max_bits + 1
    edges = [64 * i // n for i in range(n + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [[reduce(or_, (segments[(i + j) % n] for j in range(length))) for length in range(1, n + 1)] for i in range(n)]


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` (1 or 2) of each other.

    ``prints`` has distinct fingerprints (``print``) with a ``node`` each.  Where
    over ``crowd`` fingerprints share a key, pairs would grow with the square of
    the group.  These fingerprints are instead gathered around every value one bit
    away from them: at most 65 meet at a value, all within ``max_bits``, and a link
    to the smallest node there joins them.  So every pair within ``max_bits`` is
    connected, by a link or through nodes that are linked.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    ring = chains(max_bits)
    keys = prints.select(
        "node", "print",
        F.explode(F.array(*(
            F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(F.lit(signed(masks[1]))).alias("key"))
            for i, masks in enumerate(ring)
        ))).alias("k"),
    ).select("node", "print", "k.*")
    shared = keys.groupBy("at", "key").count().where("count > 1")
    keys = stage(keys.join(shared, ["at", "key"]), "near_duplicates")

    few = keys.where(F.col("count") <= crowd).drop("count")
    other = few.select("at", "key", F.col("node").alias("b"), F.col("print").alias("other"))
    differ = F.col("print").bitwiseXOR(F.col("other"))
    within = reduce(or_, (
        (F.col("at") == i)
        & reduce(and_, (F.bit_count(differ.bitwiseAND(F.lit(signed(m)))) <= n * max_bits // len(ring) for n, m in enumerate(masks, 1)))
        for i, masks in enumerate(ring)
    ))
    pairs = few.join(other, ["at", "key"]).where(F.col("node") < F.col("b")).where(within)
    pairs = pairs.where(F.bit_count(differ) <= max_bits).select(F.col("node").alias("a"), "b")

    flipped = "transform(sequence(0, 63), i -> struct(0 AS bit, print ^ shiftleft(1L, i) AS value))"
    around = {
        1: "transform(sequence(0, 63), i -> struct(i AS bit, print | shiftleft(1L, i) AS value))",
        2: f"concat(array(struct(0 AS bit, print AS value)), {flipped})",
    }[max_bits]
    crowded = keys.where(F.col("count") > crowd).select("node", "print").distinct()
    met = (
        crowded.select("node", F.explode(F.expr(around)).alias("near"))
        .groupBy("near")
        .agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("a"), "b")
    )
    return pairs.union(met.where("a <> b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document's fingerprint and the smallest ``doc_id`` it is linked to, over any number of links.

    Returns ``doc_id``, ``print`` (signed 64 bits) and ``component_id``.  Texts are
    compared by their lower-cased (A-Z) words; a shorter text than a shingle is one
    shingle; NULL, empty and blank texts have fingerprint zero and are linked like
    any other.  Equal fingerprints are one node, so copies make no pairs.  Repeated
    rows stay; a NULL ``doc_id`` never names a component; other columns are ignored.
    """
    found = map_rows(
        docs.select(F.col("doc_id").cast("long"), utf8("text")),
        lambda ids, texts: (ids, [simhash(text, shingle_words) for text in texts]),
        "doc_id long, print long",
    )
    found = stage(found, "near_duplicates")
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("node"))
    roots = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    classes = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return found.join(classes, "print").select("doc_id", "print", "component_id")
