"""Token alignment, languages and phrases against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from campaignlens.llm import languages, phrases, token_alignment

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SENTENCES = {
    "en": "the cat sat on the mat and the dog looked at it with great interest while nobody said anything about the weather",
    "de": "der Hund schläft unter dem Tisch und die Katze möchte nicht mehr nach draußen gehen weil es schon wieder regnet",
    "el": "η γάτα κοιμάται πάνω στο τραπέζι και ο σκύλος τρέχει έξω στον κήπο με τα παιδιά",
    "ru": "кошка спит на столе а собака бежит по саду вместе с детьми потому что сегодня хорошая погода",
}


def mixture(seed, lang, n):
    return " ".join(np.random.default_rng(seed).choice(SENTENCES[lang].split(), n))


TEXTS = [
    None, "", " ", "Hello, world!", "Hello, world!", "a▁b", "x <|endoftext|> y </s>", "é x\x85y \x1cz 日本 😀\tq\r\n\n  r", "aaaa" * 500, "\x00",
    *(mixture(i, "en", 30 + i) + ". The end, my friend; the end" for i in range(30)), "wörter " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    """All texts, with columns whose names the operators use themselves."""
    rows = [(i, text, ["en", None, "de"][i % 3], "x", 1, 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, run string, part int, phrase int").repartition(3)


@pytest.mark.parametrize("run_links", [100, 10**6])
def test_token_alignment(docs, run_links):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    links, shown = {}, {}
    for i, text in enumerate(TEXTS):
        links[i], shown[i] = [], (0, 0, "")
        if not text or "▁" in text:
            continue
        encoded = a_side.encode(" " + text, add_special_tokens=False)
        sizes = [len(token) for token in encoded.tokens]
        b_ids = b_side.encode(text)
        names = map(b_side.id_to_piece, b_ids)
        sizes_b = [1 if b_side.is_byte(k) else len(name.replace("▁", " ").encode()) for k, name in zip(b_ids, names, strict=True)]
        ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum(sizes_b).tolist()
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = [[str(k) for k, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((encoded.ids, ends_a), (b_ids, ends_b))]
            groups.append("|".join(map(",".join, inside)))
            links[i].append((encoded.ids[ends_a.index(end)], b_ids[ends_b.index(end)]))
            start = end
        shown[i] = len(ends_a), len(ends_b), hashlib.sha256(";".join(groups).encode()).hexdigest()
    count = Counter(link for found in links.values() for link in found)
    top = defaultdict(int)
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    found = token_alignment.align_tokens(docs, BPE, PIECES, run_links).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        pairs = links[row.doc_id]
        assert (row.n_a, row.n_b, row.groups_sha256) == shown[row.doc_id], row.doc_id
        assert (row.n_groups, row.n_links) == (len(pairs), len(pairs))
        assert (row.n_best, row.count_sum) == (sum(count[p] == top[p[1]] for p in pairs), sum(map(count.get, pairs)))


def test_token_alignment_of_nothing(docs):
    assert token_alignment.align_tokens(docs.limit(0), BPE, PIECES).count() == 0
    row = token_alignment.align_tokens(docs.where("text IS NULL"), BPE, PIECES).first()
    assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(mixture(i, lang, 60), lang) for lang in SENTENCES for i in range(40)] + [(None, "en"), ("text", None), ("", "de")]
    return languages.train(spark.createDataFrame(rows, "text string, lang string"))


def test_languages(spark, docs, model):
    texts = [(i, mixture(900 + i, lang, 4 + i % 9)) for i in range(60) for lang in [list(SENTENCES)[i % 4]]]
    found = languages.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert np.mean([row.lang == list(SENTENCES)[row.doc_id % 4] for row in found]) > 0.95
    assert all(0 < row.score <= 1 for row in found)
    odd = {row.doc_id: row for row in languages.identify_languages(docs, model).collect()}
    assert len(odd) == len(TEXTS)
    assert all((odd[i].lang, odd[i].score, odd[i].spans) == ("und", 0.0, []) for i in (0, 1, 2, 9))
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_mixed_texts_have_spans(model):
    english, german, greek = (mixture(5, lang, 25) for lang in ("en", "de", "el"))
    lang, score, spans = model.label(f"{english}! {german} 123 {greek}")
    assert [span["lang"] for span in spans] == ["en", "de", "el"] and 0.3 < score < 0.6
    whole = f"{english}! {german} 123 {greek}"
    assert whole[spans[2]["start"] : spans[2]["end"]] == greek
    assert abs(spans[1]["start"] - len(english) - 2) < 20
    assert model.label(f"{english} Tisch {english}")[1:] == (1.0, [{"lang": "en", "start": 0, "end": 2 * len(english) + 7}])


def test_best_path_equals_full_search(model):
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(0, rng.choice([1, 5, 20]), (rng.integers(1, 7), 4))
        paths = np.stack(np.meshgrid(*[range(4)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        worth = scores[np.arange(len(scores)), paths].sum(axis=1) - model.penalty * (np.diff(paths, axis=1) != 0).sum(axis=1)
        path = model.best_path(scores)
        own = scores[np.arange(len(scores)), path].sum() - model.penalty * (np.diff(path) != 0).sum()
        assert own == pytest.approx(worth.max())


def test_model_without_languages(spark, docs):
    empty = languages.train(docs.select("text", "lang").limit(0))
    assert languages.identify_languages(docs, empty).where("lang = 'und' AND score = 0").count() == len(TEXTS)


@pytest.mark.parametrize(("block_words", "longest"), [(50, 3), (10**6, 3), (10**6, 4)])
def test_phrases(docs, block_words, longest):
    count, n = defaultdict(Counter), Counter()
    for i, text in enumerate(TEXTS):
        lang = ["en", "und", "de"][i % 3]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                count[lang].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    expected = []
    for lang, found in count.items():
        frequent = {p: a for p, a in found.items() if a >= 10 and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            inside = (f for q, f in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * f < 50 * a for f in inside):
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        expected += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:15], 1)]
    assert len(expected) > 8
    assert sorted(map(tuple, phrases.mine_phrases(docs, longest, best=15, block_words=block_words).collect())) == sorted(expected)


def test_phrases_of_nothing(docs):
    assert phrases.mine_phrases(docs.limit(0)).count() == 0
    assert phrases.mine_phrases(docs.where("text IS NULL")).count() == 0
