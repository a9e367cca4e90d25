"""Token counts, conversation tries and spelling variants against plain Python versions."""

import itertools
from hashlib import sha256

import numpy as np
import pytest

from demandcast.llm import conversation_trie, spelling, token_counts
from demandcast.llm.packing import tokenizer_file

TURNS = "conv_id long, turn long, role string, text string, n int, depth int"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file())


def test_token_counts_equal_the_tokenizers_own(spark, tokenizer):
    texts = [None, "", " ", "don't, won''t 's it's!'s ''", "<|endoftext|> a", "x́ Å ﬁ ２３ 12 3a $$é—,,b", "日本語 text。ok" * 40, "İ ΣΑΣ ος", "H̱ẖ W̊", "I'LL we'Ve",
             "a\x1cb\x85c\x0bd e", "word " * 300_000, "é" * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 5, None) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, piece string")
    found = token_counts.with_token_counts(docs, tokenizer_file()).orderBy("doc_id").toPandas()
    assert found["n_tokens"].tolist() == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert found["n_bytes"].tolist() == [len((t or "").encode()) for t in texts]
    assert found["over_limit"].tolist() == [n > 2048 for n in found["n_tokens"]] and found["piece"].isna().all()


def test_random_signs_are_cut_like_the_tokenizer_does(tokenizer):
    rng = np.random.default_rng(6)
    signs = list("aZ1 .'́é—s\n\x1f界٣  ")
    with open(tokenizer_file(), encoding="utf-8") as file:
        lengths = token_counts.Lengths({}, file.read())
    for _ in range(3000):
        text = "".join(rng.choice(signs, rng.integers(1, 14)))
        assert lengths.count(text.encode()) == len(tokenizer.encode(text, add_special_tokens=False).ids), ascii(text)


def plain_trie(conversations):
    """Nodes by (depth, smallest member), for a dict of conversations as lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(path))))
        out[len(path), min(own)] = (min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves),
                                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(ends.encode()).hexdigest())
    return out


def test_trie_matches_brute_force(spark):
    # Made-up turns: few different ones, so that many conversations begin alike; one is very long.
    rng = np.random.default_rng(8)
    talks = {int(c): [(str(r), "é" * int(n)) for r, n in zip(rng.choice(["u", "a"], k), rng.integers(0, 2, k), strict=True)]
             for c, k in zip(rng.permutation(300_000)[:150], rng.integers(0, 9, 150), strict=True)}
    talks[7] = [("u", str(i // 3)) for i in range(70)]
    talks |= {1_000_000 + i: talks[7][:40] for i in range(30)}
    rows = [(c, i or None, r or None, t or None, None, None) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = conversation_trie.trie(spark.createDataFrame([tuple(r) for r in rows], TURNS), ids).toPandas()
    got = {(r.depth, r.conv_id): (None if np.isnan(r.parent_conv_id) else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in found.itertuples()}
    assert len(found) == len(got) and got == plain_trie(talks)


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie.trie(empty).count() == 0
    alone = conversation_trie.trie(empty, spark.createDataFrame([(4,), (3,)], "conv_id long")).toPandas()
    assert alone[["conv_id", "depth", "n_convs", "n_leaves"]].values.tolist() == [[3, 0, 2, 1]] and alone["ends_sha256"][0] == sha256(b"3,4").hexdigest()


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = np.random.default_rng(9)
    words = {"".join(rng.choice(list("abé"), rng.integers(7, 10))): int(10 ** rng.uniform(0.4, 5)) for _ in range(500)} | {"same" * 9: 2, "ÿÿÿÿÿÿÿ": 7}
    found = spelling.variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")).toPandas().set_index("word")
    around = {w: [v for v in words if near(w, v)] for w in words}
    forms = {w: min(own, key=lambda v: (-words[v], v)) for w, own in around.items() if own}
    forms = {w: v for w, v in forms.items() if words[v] >= 10 * words[w]}
    assert len(found) == len(words) and any(forms.get(f) for f in forms.values())
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        row = found.loc[w]
        assert (row.form or None, row.root, row.n, row.n_near) == (forms.get(w), root, words[w], len(around[w]))
        assert row.form_n == words[forms[w]] if w in forms else np.isnan(row.form_n)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Example, EXAMPLE example's éxample", "ÉXAMPLE éxample x×ample", "short", "example" * 3000] + ["Morninǵ morning"] * 3
    found = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {r["word"]: r["n"] for r in found.collect()} == {"example": 3, "éxample": 2, "morning": 6}
    assert spelling.variants(found.limit(0)).count() == 0
    assert spelling.word_counts(spark.createDataFrame([], "text string")).count() == 0


def test_reduced_neighbours_are_complete(spark):
    word = "abcab"
    made = {word[:i] + word[i + 1 :] for i in range(5)} | {word[:i] + s + word[i + 1 :] for i, s in itertools.product(range(5), "abc")} \
        | {word[:i] + s + word[i:] for i, s in itertools.product(range(6), "abc")}
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(word,)], "w string").select(F.size(spelling.neighbourhood(F.col("w"), 3)).alias("n")).first()
    assert row["n"] == len(made)
