"""Token ids, token alignment and spelling variants against the public tokenizer libraries and plain Python."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe, spelling, token_alignment
from feedlens.llm.text_parts import text_parts

FOLDER = os.environ["TOKENIZER_DIR"]
SYMBOLS = [" ", "  ", "a", "Be", "the", " and", "\n", "é", "ß", "<s>", "<|endoftext|>", "▁", "12", "'s", "=", "😀", "\t", "\x00", "中", " "]


def _mixed(seed: int, n: int) -> str:
    return "".join(random.Random(seed).choices(SYMBOLS, k=n))


# Null, empty, blank, repeated and very long texts; all are made up for the tests.
TEXTS = [None, "", " ", "word", "word", "a" * 3000, "=" * 999, " x" * 1500, _mixed(0, 200_000), *(_mixed(i, 40) for i in range(1, 200))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_parts_join_to_the_text():
    for size in (1, 7, 1000):
        assert all("".join(text_parts(t, size)) == t for t in TEXTS if t is not None)


def test_ids_are_those_of_the_public_library(spark, docs):
    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    tokenizer = byte_bpe.Tokenizer(spark, path)
    rows = docs.withColumn("ids", tokenizer.encode(F.col("text"))).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "")


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.piece_model({b"a": 0, b"b": 2})


def test_common_ends_are_those_of_both_lists():
    for seed in range(300):
        rng = random.Random(seed)
        a, b = (sorted({*rng.sample(range(200), rng.randrange(150)), 200}) for _ in range(2))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert [a[i] for i in at_a] == [b[j] for j in at_b] == sorted(set(a) & set(b))


def _aligned(aligner, text):
    """Groups and links of a text, by plain loops over whole encodings."""
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text or "")
    ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for ids, table in ((a, aligner.bytes_a), (b, aligner.bytes_b))]
    if not text or b"".join(aligner.bytes_b[i] for i in b) != f" {text}".encode():
        return "", Counter()
    groups, links, before = [], Counter(), 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ([i for i, e in zip(ids, to) if before < e <= end] for ids, to in zip((a, b), ends))
        groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
        links.update((i, j) for i in x for j in y)
        before = end
    return ";".join(groups), links


def test_alignment_and_counts_of_links(spark, docs):
    paths = [os.path.join(FOLDER, f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    docs = docs.where("length(text) < 5000 or text is null").withColumn("alignment", F.lit("replaced"))
    aligned = token_alignment.align_texts(docs, *paths)
    expected = {r.doc_id: _aligned(aligner, r.text) for r in docs.collect()}
    for r in aligned.collect():
        groups, links = expected[r.doc_id]
        assert r.alignment.groups == groups and r.alignment.n_links == links.total()
        assert {(x.a, x.b): x.times for x in r.alignment.links} == links
    held = Counter(pair for _, links in expected.values() for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for common in (10, 10**6):  # with most pairs joined by a shuffle, and with none
        for r in token_alignment.rate_links(aligned.select("doc_id", "alignment.links"), "links", common).collect():
            links = expected[r.doc_id][1]
            assert r.count_sum == sum(n * held[p] for p, n in links.items())
            assert r.n_best == sum(n for p, n in links.items() if held[p] == most[p[0]])


def test_new_words_of_many_texts_are_encoded_together_and_once(monkeypatch):
    with open(os.path.join(FOLDER, token_alignment.BYTE_FILE), encoding="utf-8") as a, open(os.path.join(FOLDER, token_alignment.PIECE_FILE), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    encoded, learn = [], aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (encoded.append(sorted(words)), learn(words)))
    texts = ["the first text", "the second text", None, "text"]
    assert aligner.align(texts).equals(aligner.align(texts))
    assert encoded == [["first", "second", "text", "the"]]


def test_wide_groups_are_counted_like_narrow_ones(monkeypatch):
    rng = np.random.default_rng(5)
    n_a, n_b = np.array([1, 40, 2]), np.array([3, 50, 1])
    a, b = rng.integers(0, 5, 43).astype(np.int32), rng.integers(0, 5, 54).astype(np.int32)
    narrow = token_alignment.linked_ids(a, b, n_a, n_b)
    monkeypatch.setattr(token_alignment, "WIDE", 10)
    assert all((x == y).all() for x, y in zip(narrow, token_alignment.linked_ids(a, b, n_a, n_b)))


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_equal_all_pairs_compared(spark):
    rng, counts = random.Random(6), Counter()
    for stem in ("abcabcab", "aaaaaaa", "réveillé", "strasse", "xyxyxyx", "Übermut"):
        for _ in range(60):  # made-up misspellings, one edit after another
            word = stem
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "x", word[at] + "b"]) + word[at + 1 :]
            counts[word] += rng.choice([5, 6, 30, 200])
    texts = [f"1{w},{w.upper() if w.isascii() else w}-\n" * (n // 2) + (w if n % 2 else "") for w, n in counts.items()]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "", "short"]], "text string")
    known = {w: n for w, n in counts.items() if len(w) >= 6}
    near = {w: [v for v in known if _one_edit(w, v)] for w in known}
    form = {w: min(v, key=lambda x: (-known[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if known[f] >= 5 * known[w]}
    rows = spelling.word_spellings(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == {w: (n, len(near[w]), form.get(w), known.get(form.get(w))) for w, n in known.items()}
    for r in rows:
        root = r.word
        while root in form:
            root = form[root]
        assert r.root == root


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    paths = [os.path.join(FOLDER, f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    assert spelling.word_spellings(none).count() == 0
    assert token_alignment.rate_links(token_alignment.align_texts(none, *paths).select("doc_id", "alignment.links"), "links").count() == 0


def test_pivots_do_not_overlap_and_cost_least():
    for seed in range(200):
        rng = random.Random(seed)
        grams = [(rng.randrange(9), at) for at in sorted(rng.sample(range(12), rng.randrange(3, 9)))]
        cost = [rng.randrange(50) for _ in range(9)]
        (a, i), (b, j) = spelling.cheapest_pair(grams, cost)
        assert i + 2 <= j and cost[a] + cost[b] == min(cost[x] + cost[y] for x, k in grams for y, m in grams if k + 2 <= m)
