"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from campaignlens.llm import decontamination, line_rules, near_duplicates, personal_data, repeated_passages
from campaignlens.llm import sentence_pieces, token_counts, token_files, toxicity
from campaignlens.llm.chat import format_chats, ordered_calls
from campaignlens.llm.components import connected_components
from campaignlens.sources.committed import new_attempt

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passage(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeinorst"), 5)) for _ in range(n))


LONG, SHARED = passage(1, 30_000), passage(2, 120)
TEXTS = [
    None, "", " \n\t ", "Hello, world!", "hello world", "a b", "É x\x85y \x1cz 日本 😀", SHARED, SHARED, SHARED + " more",
    passage(3, 60) + "\n" + SHARED + "\n" + passage(4, 60), LONG, "same line\nsame line\n" * 40, passage(5, 49), passage(5, 50), passage(5, 50),
    " ".join(["one two three"] * 50), "call 1.2.3.4 a@b.co 4242 4242 4242 4242 +1 (555) 555-0100", "x <|endoftext|> y",
]


@pytest.fixture(scope="module")
def docs(spark):
    """All texts, with columns whose names the operators use themselves."""
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, hash string, n_chars long").withColumn("source", F.lit(None).cast("string"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_token_blocks_round_trip():
    rng = np.random.default_rng(0)
    for size in (1, 255, 256, 257, 3000):
        for top in (1, 2, 50_000, 2**32 - 1):
            ids = rng.integers(0, top, size, dtype=np.uint32)
            ids[::97] = rng.integers(0, 2**32 - 1)
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()
            assert (token_files.unpack(token_files.pack(ids), 1, 2) == ids[256:512]).all()


def test_token_files(spark, docs, empty, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    path = new_attempt(scratch_dir)
    token_files.write_token_files(docs, path, BPE, segment_tokens=100)
    start = 0
    for row in token_files.read_token_index(spark, path).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = new_attempt(scratch_dir)
    token_files.write_token_files(empty, path, BPE)
    assert token_files.read_token_index(spark, path).count() == 0


def test_token_ids_with_any_white_space_and_marks():
    from tokenizers import Tokenizer

    tokenizer, encode = Tokenizer.from_file(BPE), token_files.encoder(BPE)
    rng = np.random.default_rng(3)
    for size in rng.integers(0, 14, 5000):
        text = "".join(rng.choice(list("abzÉÿ×ªµŁ中1² \n\t\x1c\x85\xa0.,;!'(s\u0301"), size))
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 70), (5, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(1, 51)} | {90: 70, 80: 70}


@pytest.mark.parametrize(("max_bits", "crowd"), [(1, 64), (2, 64), (2, 3), (1, 3)])
def test_links_join_all_close_fingerprints(spark, max_bits, crowd):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, k)) for c in centres for k in range(5) for _ in range(5)}
    rows = [(i, near_duplicates.signed(v % 2**64)) for i, v in enumerate(sorted(values))]
    links = near_duplicates.near_links(spark.createDataFrame(rows, "node long, print long"), max_bits, crowd)
    got = dict(map(tuple, connected_components(links).collect()))
    root = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if ((a ^ b) % 2**64).bit_count() <= max_bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {i: r for i, r in enumerate(root) if r != i} == got


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert found[8].component_id == 7 and len(found) == len(TEXTS)
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in zip(*(SHARED.split()[i:] for i in range(3)))]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert found[7]["print"] % 2**64 == bits
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, empty):
    items = [(1, SHARED), (1, SHARED), (2, "HELLO"), (3, None), (4, ""), (5, "a b"), (6, passage(3, 20)), (7, "no such words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    for row in decontamination.contamination(docs, benchmark).collect():
        w, hit, found = words(TEXTS[row.doc_id]), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if items_here := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        expected = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == expected, row.doc_id
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0 OR contaminated").count() == 0


def test_repeated_passages(docs, empty):
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    for bits in (26, 12):  # a sketch that is much too small only costs time
        found = repeated_passages.remove_repeated_passages(docs, cell_bits=max(bits, 15)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_line_rules(spark, docs, empty):
    assert line_rules.judge_documents(empty).count() == 0
    measured = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert (measured[0].n_words, measured[0].base_failed, measured[0].kept) == (0, True, False)
    assert (measured[12].n_dup_lines, measured[12].n_repeat_words) == (79, 160)
    assert measured[7].kept and measured[11].kept
    footer = "All rights reserved by the example company"
    pages = [(i, f"{passage(100 + i, 70)}\n{footer}", "host") for i in range(40)]
    copies = [(100 + i, f"{passage(7, 40)}\n{passage(8, 40)}", "host") for i in range(60)]
    poor = [(200, "\n".join([footer.upper() + " "] * 9 + ["\n".join(f"{w} {w}" for w in passage(9, 3).split())]), "host")]
    pages = spark.createDataFrame(pages + copies + poor, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.keep_good_documents(pages).collect()}
    assert kept.keys() == {*range(40), *range(100, 160)}  # copies are not boilerplate
    assert kept[3] == passage(103, 70) and kept[100].count("\n") == 1


def test_lines_that_always_come_together_are_boilerplate(spark):
    footer = "\n".join(["All rights reserved", "Contact the example company", "Terms of use"])
    menu = "\n".join(passage(600 + i, 8) for i in range(10))
    pages = [(i, f"{passage(700 + i, 70)}\n{footer}", "host") for i in range(30)]
    menus = [(100 + i, f"{menu}\n{passage(800 + i, 60)}", "host") for i in range(30)]
    copies = [(200 + i, f"{passage(7, 40)}\n{passage(8, 40)}", "host") for i in range(60)]
    rows = spark.createDataFrame(pages + menus + copies, "doc_id long, text string, source string")
    found = {r.doc_id: (r.kept, len(r.removed)) for r in line_rules.judge_documents(rows).collect()}
    assert found == {i: (True, 3) for i in range(30)} | {100 + i: (False, 10) for i in range(30)} | {200 + i: (True, 0) for i in range(60)}
    assert {r.doc_id: r.text for r in line_rules.keep_good_documents(rows).collect()}[4] == passage(704, 70)


def test_personal_data(docs, empty):
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert spans[17] == [("email", 13, 19), ("ip", 5, 12), ("card", 20, 39), ("phone", 40, 57)]
    assert spans[0] == spans[11] == [] and personal_data.personal_data(empty).count() == 0
    assert personal_data.mask(TEXTS[17]) == "call <ip> <email> <card> <phone>"
    # Made-up account number with valid check digits, and one with a wrong digit.
    assert [s.kind for s in personal_data.find_spans("GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32")] == ["iban"]
    assert not personal_data.find_spans("555-123-4567") and personal_data.find_spans("tel 555-123-4567")
    assert personal_data.mask_personal_data(docs).where("doc_id = 0 AND text IS NULL").count() == 1


def test_account_numbers_end_where_their_country_says():
    # Made-up account numbers with valid check digits.
    belgian, spanish = "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"
    for text in (f"{belgian} BIC", f"{spanish} BANK", f"{belgian} 2024", f"AB12 {belgian} X", belgian.replace(" ", "") + " BIC"):
        assert personal_data.mask(text) == re.sub("BE68.*7034|ES91.*1332", "<iban>", text)
    assert personal_data.mask(f"{belgian} {belgian} {spanish} SA") == "<iban> <iban> <iban> SA"
    assert not personal_data.find_spans("BE68 5390 0754 7034BIC") and not personal_data.find_spans("BE68 5390 0754 7035 BIC")


def test_pieces_and_counts(docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    encoded = sentence_pieces.encode(docs, PIECES)
    for row in sentence_pieces.decode(encoded, PIECES).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode(text) and row.text == text
    assert sentence_pieces.encode_and_check(docs, PIECES).exceptAll(sentence_pieces.decode(encoded, PIECES)).count() == 0
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECES).collect()}
    assert counts[0] == counts[1] == 0 and token_counts.count_tokens(empty, PIECES).count() == 0


def test_toxicity(spark, docs, empty):
    insults = ["blorgface", "snivelwit", "grubbrain"]  # made up for the test
    texts = [passage(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} {insults[i % 3]}" if i % 4 == 0 else "") for i in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    model = toxicity.fit(texts[:300], labels[:300])
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[300:], labels[300:], strict=True)]
    assert np.mean(right) > 0.95
    assert model.score(passage(999, 40) + " blo-rg-face s n i v e l w i t grubxbrain") > 0.5
    scores = toxicity.score_toxicity(docs, model)
    assert scores.where("score BETWEEN 0 AND 1").count() == len(TEXTS)
    assert toxicity.score_toxicity(empty, model).count() == 0
    assert 0 <= toxicity.fit(["a"], [1]).score("") <= 1 and 0 <= toxicity.fit([], []).score("x") <= 1


def test_toxicity_in_other_scripts():
    greek = str.maketrans("abdeinorst", "αβδεινορστ")
    insults = ["ξυλοφαγ", "μπουζχα", "κλαψγκω"]  # made up for the test
    harmless = [passage(5000 + i, 1).translate(greek) + passage(6000 + i, 1).translate(greek)[:2] for i in range(60)]  # as long as the insults
    pick = np.random.default_rng(5)
    texts = [" ".join([*pick.choice(harmless, 40), *(insults if i % 4 == 0 else [])]) for i in range(400)]
    labels = np.arange(400) % 4 == 0
    model = toxicity.fit(texts[:300], labels[:300].astype(int).tolist())
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in zip(texts[300:], labels[300:], strict=True)]) > 0.95


def test_chats(spark):
    calls = "array<struct<id: string, name: string, arguments: string>>"
    schema = f"conv_id long, turn long, role string, text string, tool_calls {calls}, tool_call_id string, step int"
    rows = [  # a chat made up for the test
        (1, 0, "user", "hi", None, None, 9), (1, 1, "assistant", None, [("b", "add", '{"y": "$a", "x": 1}'), ("a", "add", '{"x": 2}')], None, 9),
        (1, 2, "tool", "3", None, "b", 9), (1, 3, "tool", "2", None, "a", 9), (1, 4, "tool", "?", None, "lost", 9),
        (2, 0, "assistant", "", [("a", "add", '{"x": "one"}'), ("c", "none", "{"), ("d", "add", '{"x": "$d"}')], None, 9),
    ]
    tools = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    found = format_chats(spark.createDataFrame(rows, schema), tools).orderBy("conv_id", "turn", "step").collect()
    assert [(r.turn, r.step, r.problem) for r in found if r.conv_id == 1] == [(0, 0, None), (1, 0, None), (1, 1, None), (1, 2, None), (4, -1, "no call")]
    assert found[1].message.startswith('{"content":null,"role":"assistant","tool_calls":[{"arguments":{"x":2},"id":"a","name":"add"},')
    assert found[2].message == '{"content":"2","name":"add","role":"tool","tool_call_id":"a"}'
    assert [r.problem for r in found if r.conv_id == 2 and r.step] == ["arguments.x is not of type integer", "unknown tool", "circular use of results"]
    assert format_chats(spark.createDataFrame([], schema), tools).count() == 0


def test_calls_without_identifier_stay(spark):
    calls = "array<struct<id: string, name: string, arguments: string>>"
    given = [(None, "add", '{"x": 1}'), ("", "add", '{"x": 2}'), (None, "add", '{"x": 3}'), ("a", "add", '{"x": 4}')]  # made up for the test
    rows = [(1, 0, "assistant", None, given, None), (1, 1, "tool", "4", None, "a"), (1, 2, "assistant", None, given[:1], None)]
    chats = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {calls}, tool_call_id string")
    found = format_chats(chats, {"add": {"type": "object"}}).orderBy("turn", "step").collect()
    lost = "no identifier"
    assert [(r.turn, r.step, r.problem) for r in found] == [(0, 0, None), (0, 1, lost), (0, 2, lost), (0, 3, lost), (0, 4, None), (2, 0, None), (2, 1, lost)]
    assert all(f'"x":{i}' in found[0].message for i in range(1, 5))


def test_only_results_of_calls_escape_the_schema():
    tools = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}}}
    calls = [{"id": i, "name": "add", "arguments": f'{{"x": {x}}}'} for i, x in (("a", 1), ("b", '"$a"'), ("c", '"$100"'), ("d", '"$"'))]  # made up for the test
    wrong = "arguments.x is not of type integer"
    assert {call["id"]: problem for call, problem in ordered_calls(calls, tools)} == {"a": None, "b": None, "c": wrong, "d": wrong}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    clean = [(i, passage(1000 + i, 80), "en", "host", 1) for i in range(30)]
    bad = [(50, clean[3][1], "en", "host", 1), (51, SHARED, "en", "host", 1), (52, "short", "en", "host", 1), (53, None, None, None, None)]
    spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, SHARED)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: text for i, text, *_ in clean}


def test_pipeline_tells_rows_apart_without_ids(spark, tmp_path):
    import corpus_pipeline

    texts = [passage(1100 + i, 80) for i in range(6)]
    ids = [None, None, 7, 7, 3, None]
    rows = [*zip(ids, texts, strict=True), (9, texts[4]), (None, texts[4]), (None, SHARED), (7, SHARED)]
    spark.createDataFrame([(*row, "host") for row in rows], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, SHARED)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(zip(ids, texts, strict=True), key=str)


def test_benchmark_documents_are_dropped_without_a_shuffle(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, passage), (2, "something else"), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path))
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("doc_id IS NULL OR doc_id = 2").collect()))
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_long_dotted_numbers_are_no_addresses():
    assert not personal_data.find_spans("1." + "9" * 5000 + ".3.4")
    assert personal_data.mask("at 1." + "0" * 5000 + ".3.4") == "at <ip>"


def test_odd_tool_arguments_are_problems():
    tools = {"add": {"type": "object"}}
    odd = ['{"x": "\\ud800"}', "[" * 100_000, '{"x":' * 500 + "1" + "}" * 500, '{"x": NaN}', "{"]  # made up for the test
    calls = [None, *({"id": str(i), "name": "add", "arguments": text} for i, text in enumerate(odd))]
    found = ordered_calls(calls, tools)
    assert len(found) == 6 and all(problem for _, problem in found)
    assert [call["arguments"] for call, _ in found[1:]] == odd


def test_components_of_large_ids(spark):
    ids = [2**62 + 2**33 * i for i in range(40)]
    links = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == dict.fromkeys(ids[1:], ids[0])


def test_token_counts_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=PIECES)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, PIECES).collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}
    trie = token_counts.WordTrie(PIECES)
    for word in ("▁" + "abcdefgh" * 5000, "▁" + "日本語の文章" * 2000):
        assert trie.count(word) == len(library.encode(word[1:])) and trie.nodes <= 2 * token_counts.DEPTH


def test_hosts_judge_the_same_document_apart(spark):
    menu = "\n".join(passage(900 + i, 8) for i in range(10))
    text = f"{menu}\n{passage(950, 60)}"
    pages = [(i, f"{menu}\n{passage(960 + i, 60)}", "busy", "a", "b") for i in range(30)] + [(99, text, "busy", "c", "d"), (99, text, "quiet", "e", "f")]
    rows = spark.createDataFrame(pages, "doc_id long, text string, source string, row string, verdict string")
    assert [tuple(row) for row in line_rules.keep_good_documents(rows).collect()] == [pages[-1]]


def test_quality_measures_equal_brute_force(docs):
    for row in line_rules.judge_documents(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = {run: 0 for run in runs}
        for run in runs:
            count[run] += 1
        covered = {i + j for i, run in enumerate(runs) if count[run] > 1 for j in range(3)}
        expected = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered)
        assert tuple(row[m] for m in line_rules.MEASURES) == expected, row.doc_id
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_pieces_follow_the_normaliser_of_the_model(tmp_path):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(Path(PIECES).read_bytes())
    alphabet = [*"aeinst  .,A1\n", "é", "ß", "ж", "語", "▁", "\u0301", "😀", "\t"]
    pick = np.random.default_rng(3)
    texts = ["", " ", "   ", *("".join(pick.choice(alphabet, pick.integers(1, 40))) for _ in range(1500))]
    for number, (prefix, single) in enumerate([(True, False), (False, False), (True, True), (False, True)]):
        model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = prefix, single
        path = tmp_path / f"{number}.model"
        path.write_bytes(model.SerializeToString())
        library, encode = SentencePieceProcessor(model_file=str(path)), sentence_pieces.encoder(str(path))
        for text in texts:
            assert encode(text).tolist() == library.encode(text), (prefix, single, text)
    model.normalizer_spec.precompiled_charsmap = b"rules"
    (tmp_path / "rules.model").write_bytes(model.SerializeToString())
    with pytest.raises((ValueError, RuntimeError)):
        sentence_pieces.encoder(str(tmp_path / "rules.model"))


def test_size_of_the_bitmap_changes_no_result(spark, monkeypatch):
    items = spark.createDataFrame([(i, passage(i, 30)) for i in range(40)], "item_id int, text string")
    rows = [(i, passage(100 + i, 60) + " " + passage(i, 30)[:120] + " " + passage(200 + i, 9)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for bounds in [(1, 2), (1, 1 << 20), (1 << 14, 1 << 20)]:  # full, fitting and nearly empty
        monkeypatch.setattr(decontamination, "BITMAP_WORDS", bounds)
        found.append(sorted(map(str, decontamination.contamination(docs, items).collect())))
    assert found[0] == found[1] == found[2] and sum("n_hit=0" not in row for row in found[0]) == 40
    assert [decontamination.bitmap_words(n) for n in (0, 10**6, 10**9)] == [1 << 14, 1 << 18, 1 << 20]


def test_harmless_stems_of_insults():
    stems, endings = ["blorg", "snivel"], ["an", "or", "ik", "um", "eth", "osh"]  # made up for the test
    pick = np.random.default_rng(7)

    def text(i):
        extra = [pick.choice(stems) + (pick.choice(endings) if i % 4 == 0 else "") for _ in range(3)]
        return " ".join([passage(i, 40), *extra])

    texts, labels = [text(i) for i in range(400)], [int(i % 4 == 0) for i in range(400)]
    model = toxicity.fit(texts[:300], labels[:300])
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[300:], labels[300:], strict=True)]) > 0.95


def test_toxicity_is_trained_on_labelled_texts(spark):
    rows = [(i, passage(i, 30) + " blorgface" * (i % 2)) for i in range(200)] + [(500, None)]  # made up for the test
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, 1), (600, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels, most_rows=150)
    assert model.score(passage(999, 30) + " blorgface blorgface") > 0.5 > model.score(passage(998, 30))
