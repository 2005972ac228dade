"""Count the tokens of texts without encoding them.

Distinct words go into a trie.  A node holds how the characters down to it end and
in how many tokens, so words with a common beginning share that work, and a word's
count is read off its last node.  The counts are those of the model's own encoding.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.sentence_pieces import merge_table, pieces
from campaignlens.llm.texts import Cache, map_rows


#: Words are kept in the trie up to this many characters; what follows is computed each time.
DEPTH = 64


class WordTrie:
    """The last token of every prefix and how many there are; ``count`` gives the number of tokens of a word."""

    def __init__(self, model_file: str, most_nodes: int = 400_000):
        self.model, self.most_nodes = pieces(model_file), most_nodes
        self.apart = merge_table(self.model)
        self.clear()

    def clear(self) -> None:
        self.root: dict = {}
        self.nodes = 0

    def count(self, word: str) -> int:
        if self.nodes > self.most_nodes:
            self.clear()
        size = self.model.longest + 1
        node, recent, state = self.root, [(0.0, -1, 0)] * size, (0.0, -1, 0)
        for end, character in enumerate(word, 1):
            below = node.get(character) if node is not None else None
            if below is None:
                state = self.forward(word, end, recent)
                if node is not None and end <= DEPTH:
                    below = node[character] = {"": state}
                    self.nodes += 1
            else:
                state = below[""]
            node = below
            recent[end % size] = state
        return state[2]

    def forward(self, word: str, end: int, recent: list[tuple[float, int, int]]) -> tuple[float, int, int]:
        """Cost, last token and number of tokens of ``word[:end]``, given those of the prefixes before.

        In BPE models only one token can come last: the one that the merge rules keep apart from what its own
        prefix ends with.  In unigram models it is that of the least cost.
        """
        model, size = self.model, len(recent)
        node, found = model.endings, []
        if word[end - 1] not in model.ids:
            cost, _, n = recent[(end - 1) % size]
            found.append((cost + model.fallback_cost, -1, n + len(model.fallback(word[end - 1]))))
        for start in range(end - 1, max(-1, end - size), -1):
            node = node.get(word[start])
            if node is None:
                break
            if piece := node.get(""):
                cost, last, n = recent[start % size]
                if not model.ranks:
                    found.append((cost + piece[0], piece[1], n + 1))
                elif last < 0 or self.apart[last, piece[1]]:
                    return 0.0, piece[1], n + 1
        return min(found)


@lru_cache(maxsize=2)
def counter(model_file: str):
    trie = WordTrie(model_file)
    counts = Cache(trie.count)
    return trie.model.split, counts


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text.

    Words are cut at spaces and before marks.  NULL and empty texts count zero.  Repeated rows
    stay; other columns are ignored.
    """

    def count(ids, texts):
        split, counts = counter(model_file)
        words = [split(text) for text in texts]
        return ids, list(map(len, words)), [sum(map(counts.__getitem__, w)) for w in words]

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_rows(docs, count, "doc_id long, n_words long, n_tokens long")
