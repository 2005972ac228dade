"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window into
shingles, short runs of words.  A document holds a window only if it holds all its
shingles, so it is enough to join on one: the shingle that is rarest in the
documents.  Then the window's place and length must fit the document, and all its
shingles must follow each other there.

A bitmap keeps words that are in no benchmark shingle out of the join.  It grows with
the benchmark up to 8 MB; a benchmark of over four million words lets more words pass,
with the same result.
Everything here is Spark SQL; no row leaves the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import stage

LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
#: Words are runs of a-z, 0-9 and everything beyond ASCII.
WORDS = rf"array_remove(split({LOWERED}, r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), '')"
#: Fewest and most words of 64 bits in a bitmap.
BITMAP_WORDS = 1 << 14, 1 << 20


def bitmap_words(shingles: int) -> int:
    """A power of two that gives each shingle sixteen bits, within bounds."""
    least, most = BITMAP_WORDS
    return min(most, max(least, 1 << (shingles // 4).bit_length()))


def place(shingle: str, words: int | str) -> str:
    return f"CAST({shingle} & ({words} - 1) AS INT)"


def bit(shingle: str) -> str:
    return f"CAST(shiftrightunsigned({shingle}, 40) & 63 AS INT)"


def in_bitmap(shingle: str) -> str:
    """Whether the column ``bitmap`` may hold a shingle; it always says so of those that it holds."""
    return f"shiftrightunsigned(bitmap[{place(shingle, 'size(bitmap)')}], {bit(shingle)}) & 1 = 1"


def bitmap_of(shingles: DataFrame, words: int) -> Column:
    """A bit for every value of ``shingle``, as one array of ``words`` longs."""
    return (
        shingles.selectExpr(f"{place('shingle', words)} AS place", f"shiftleft(1L, {bit('shingle')}) AS bits")
        .union(shingles.sparkSession.range(words).selectExpr("CAST(id AS INT)", "0L"))
        .groupBy("place")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.expr("transform(array_sort(collect_list(struct(place, bits))), x -> x.bits)"))
        .scalar()
    )


def shingles_of(length: int) -> str:
    """Place (from 1) and hash of every run of ``length`` of the ``words``."""
    following = "".join(f", get(words, i + {n})" for n in range(1, length))
    return f"transform(words, (w, i) -> struct(i + 1 AS at, xxhash64(w{following}) AS shingle))"


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 3, one_hit_in: int = 20
) -> DataFrame:
    """Per document the words that lie in a benchmark window, and the items they come from.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``window`` consecutive words
    of an item; a shorter item is one window; an item without words has none.  Words are
    compared by 64-bit hashes of their shingles.  Returns ``doc_id``, ``n_words``,
    ``n_hit``, ``items`` (their ids as sorted strings) and ``contaminated``: at least one
    word in ``one_hit_in`` is hit.  NULL texts have no words.  Repeated rows stay,
    repeated items count once, other columns are ignored.
    """
    windows = (
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", f"{WORDS} AS words")
        .where("size(words) > 0")
        .selectExpr("item_id", f"explode(transform(sequence(1, greatest(1, size(words) - {window - 1})), i -> slice(words, i, {window}))) AS words")
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
        .selectExpr("*", f"least(size(words), {shingle}) AS length")
    )
    lengths = [row[0] for row in windows.select("length").distinct().orderBy("length").collect()]  # up to ``shingle``
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", f"{WORDS} AS words")
    runs = "CASE length " + " ".join(f"WHEN {n} THEN {shingles_of(n)}" for n in lengths or [1]) + " END"
    windows = windows.selectExpr("items", "length", "size(words) AS size", f"transform(slice({runs}, 1, size(words) - length + 1), x -> x.shingle) AS run")
    windows = stage(windows, "decontamination")
    size = bitmap_words(windows.count())  # nearly every window brings one new shingle

    # Per document and shingle length, the places that may begin a benchmark shingle.
    found = ", ".join(
        f"struct({n} AS length, filter({shingles_of(n)}, x -> {in_bitmap('x.shingle')} AND x.at <= size(words) - {n - 1}) AS places)"
        for n in lengths or [1]
    )
    found = texts.withColumn("bitmap", bitmap_of(windows.select(F.explode("run").alias("shingle")), size)).selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", "CAST(size(words) AS LONG) AS n_words", f"array({found}) AS found"
    )
    found = stage(found, "decontamination")
    places = found.selectExpr("row", "n_words", "inline(found)").where("size(places) > 0")

    frequency = places.selectExpr("explode(places.shingle) AS shingle").groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        windows.selectExpr("*", "posexplode(run) AS (offset, shingle)")
        .join(frequency, "shingle", "left")
        .groupBy("items", "length", "size", "run")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
        .where("rarest.n > 0")  # else no document has the window
        .select("items", "length", "size", "run", "rarest.shingle", "rarest.offset")
    )
    rarest = stage(rarest, "decontamination")

    # With each place that has a rarest shingle go its neighbours, as far as a window reaches.
    near = f"struct(x.at AS at, x.shingle AS shingle, least(i, {window}) AS before, slice(places, greatest(1, i + 1 - {window}), {2 * window}) AS near)"
    hits = (
        places.withColumn("bitmap", bitmap_of(rarest.select("shingle"), size))
        .selectExpr("row", "n_words", "length", f"filter(transform(places, (x, i) -> IF({in_bitmap('x.shingle')}, {near}, NULL)), x -> x IS NOT NULL) AS places")
        .selectExpr("row", "n_words", "length", "inline(places)")
        .join(rarest, ["length", "shingle"])
        .selectExpr("row", "n_words", "items", "run", "at - offset AS start", "at - offset + size AS end", "before - offset + 1 AS first", "near")
        .where("start >= 1 AND end <= n_words + 1 AND first >= 1")
        .selectExpr("*", "slice(near, first, size(run)) AS there")
        .where("there.shingle = run AND get(there, 0).at = start AND get(there, size(run) - 1).at = start + size(run) - 1")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .selectExpr(
            "row", "items",
            "aggregate(spans, struct(0L AS n, 0L AS done), (a, s) -> struct(a.n + greatest(0L, s.end - greatest(s.start, a.done)) AS n, greatest(a.done, CAST(s.end AS LONG)) AS done), a -> a.n) AS n_hit",
        )
    )
    return (
        found.select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .selectExpr("doc_id", "n_words", "coalesce(n_hit, 0L) AS n_hit", "coalesce(items, array()) AS items")
        .withColumn("contaminated", F.expr(f"n_hit > 0 AND {one_hit_in} * n_hit >= n_words"))
    )
