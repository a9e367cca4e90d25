"""Small made-up texts with known results for the operators on documents."""

import hashlib
import itertools
import os
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandcast.llm import decontamination, exact_dedup, line_dedup, near_dedup, packing, pseudonyms, tokens, toxicity, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "a", "a", "A a\tb", "ab", "é ü", "x " * 5000, "a  b\n"]
SCHEMA = "doc_id long, text string, lang string, source string, key string, size int, items string"


def frame(spark, texts):
    """Documents with nulls in every other column and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, None, "mine", None, None) for i, t in enumerate(texts)], SCHEMA)


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_word_hashes_tell_words_apart():
    texts = [t.encode() for t in ["One two, TWO", "", "é1 one", "...", "two"]]
    found = words.split(texts)
    assert np.diff(found.bounds).tolist() == [3, 0, 2, 0, 1]
    h = found.hashes()
    assert h[1] == h[2] == h[5] and h[0] == h[4] and len(set(h.tolist())) == 3


def test_equal_texts_form_groups(spark):
    rows = exact_dedup.groups(frame(spark, ODD_TEXTS).drop("key")).toPandas().set_index("doc_id")
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in ODD_TEXTS]
    for i, body in enumerate(bodies):
        same = [j for j, b in enumerate(bodies) if b == body]
        keep = min(same, key=lambda j: (-len(ODD_TEXTS[j] or ""), j))
        row = rows.loc[i]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), keep == i)
        assert row.text_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_overfull_buckets_split_until_they_fit():
    counts = {0: 3, 1: 3, 40000: 2, 65535: 1}
    buckets = exact_dedup.split_buckets(counts, capacity=3)
    ends = [first + (1 << (exact_dedup.MAX_DEPTH - depth)) for first, depth in buckets]
    assert buckets[0][0] == 0 and ends[-1] == 1 << exact_dedup.MAX_DEPTH
    assert [b for b, _ in buckets[1:]] == ends[:-1]
    assert all(sum(n for s, n in counts.items() if a <= s < e) <= 3 for (a, _), e in zip(buckets, ends, strict=True))


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{n}" for n in rng.integers(0, 400, 120)) for _ in range(12)]
    texts = [*ODD_TEXTS, *base]
    for text in base[:6]:
        for change in (1, 3, 12):
            parts = text.split()
            for at in rng.choice(len(parts), change, replace=False):
                parts[at] = "new"
            texts.append(" ".join(parts))
    found = near_dedup.classes(frame(spark, texts)).toPandas().set_index("doc_id")["class_id"]
    sets = []
    for text in texts:
        own = plain_words(text)
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert [found[i] for i in range(len(texts))] == root


def test_near_pairs_within_a_template_are_found(spark):
    # Made-up texts: all share 280 words, which leaves them just below the threshold; pairs share 8 more.
    shared = " ".join(f"t{n}" for n in range(280))
    texts = [f"{shared} " + " ".join([*(f"p{i // 2}x{n}" for n in range(8)), *(f"o{i}x{n}" for n in range(32))]) for i in range(400)]
    found = near_dedup.classes(frame(spark, texts)).toPandas().set_index("doc_id")["class_id"]
    assert [found[i] for i in range(400)] == [i - i % 2 for i in range(400)]


def test_near_duplicates_gather_no_table_on_the_driver(spark):
    docs = frame(spark, ["one two three four five six"] * 3 + ["seven", None])
    sets = near_dedup.profiles(docs)
    roots = spark.createDataFrame([(0, 0), (1, 0), (2, 2)], "id long, root long")
    members = spark.createDataFrame([(1, 0, 2), (1, 1, 2), (1, 2, 2)], "bucket long, doc_id long, size int")
    opened = roots.withColumnRenamed("id", "doc_id")
    pairs = near_dedup.possible(opened, sets, 0.8)
    for found in (near_dedup.classes(docs), near_dedup.mixed(members, roots), pairs, near_dedup.similar(pairs, sets, 0.8)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    one, other = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    found = near_dedup.signatures(np.concatenate([elements] * 2), np.array([0, 300, 600]), 4000, np.concatenate([one, other]))
    true = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((found[0] == found[1]).mean() - true) < 0.04


@pytest.mark.parametrize("block", [10, decontamination.MAX_WINDOWS])
def test_benchmark_windows_match_brute_force(spark, block):
    items = {"1": "One two three four five six seven eight nine ten eleven", "2": "short item", "3": None, "4": "", "5": "short ITEM"}
    long_item = items["1"].split()
    texts = [*ODD_TEXTS, "x " + " ".join(long_item[:10]).upper() + " y", " ".join(long_item[:9]), "a short, item! short", " ".join(long_item) * 2]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.hits(frame(spark, texts), benchmark, max_windows=block).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        own, hit, held = plain_words(text), set(), set()
        for item, wanted in ((k, plain_words(v)) for k, v in items.items()):
            size = min(10, len(wanted))
            windows = {tuple(wanted[j : j + size]) for j in range(len(wanted) - size + 1)} if size else set()
            for j in range(len(own)):
                if tuple(own[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    held.add(item)
        row = found.loc[i]
        assert row.n_words == len(own) and set(row["items"]) == held
        assert decontamination.covered(zip(row.starts, row.sizes, strict=True)) == len(hit)


@pytest.mark.parametrize("block", [4, decontamination.MAX_WINDOWS])
def test_repeated_documents_and_unnamed_items_keep_their_hits(spark, block):
    docs = spark.createDataFrame([(1, "a short item"), (1, "a short item"), (1, "clean"), (2, "no name here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("1", "short item"), (None, "no name")], "item_id string, text string")
    found = sorted((r.doc_id, r.n_words, list(r.starts), list(r["items"])) for r in decontamination.hits(docs, benchmark, max_windows=block).collect())
    assert found == [(1, 1, [], []), (1, 3, [1], ["1"]), (1, 3, [1], ["1"]), (2, 3, [0], [])]


def test_columns_named_like_those_of_the_operators(spark):
    docs = spark.createDataFrame([(1, "a", "s", 5, 6, 7), (2, "a ", "s", 5, 6, 7)], "doc_id long, text string, source string, key int, common int, group_size int")
    groups = exact_dedup.groups(docs).orderBy("doc_id").collect()
    assert [(r.key, r.common, r.group_size, r.keep_id) for r in groups] == [(5, 6, 2, 2)] * 2
    assert [r.common for r in line_dedup.without_boilerplate(docs, "source").collect()] == [6, 6]


def test_benchmark_spans_are_cut(spark):
    docs = frame(spark, ["before, short item after", "clean", None])
    benchmark = spark.createDataFrame([("1", "short item")], "item_id string, text string")
    cut = decontamination.without_leaks(docs, benchmark, whole=False).orderBy("doc_id").toPandas()
    assert cut["text"].tolist() == ["before,  after", "clean", None]
    assert decontamination.without_leaks(docs, benchmark).count() == 2


def test_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    texts = ["don't, won''t 's it's!'s", "<|endoftext|> a", "", "x́ Å ﬁ ２３ 12 3a $$é—,,b", "日本語 text。ok", "İ ΣΑΣ ος", "I'LL we'Ve", "a\x1cb c"]
    ids, bounds = tokens.Encoder(definition).encode(words.utf8(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_packing_is_gapless_and_tight(spark):
    docs = frame(spark, [*ODD_TEXTS, *(f"word {i} " * (i * 7 % 300) for i in range(200))])
    parts = packing.pieces(docs, packing.tokenizer_file())
    rows = packing.pack(parts, shard_pieces=64).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == parts.count() and not rows.duplicated(["doc_id", "piece"]).any()
    by_sequence = rows.groupby("sequence_id")["length"]
    assert (by_sequence.cumsum() - rows["length"] == rows["offset"]).all() and by_sequence.sum().max() <= packing.CAPACITY
    assert by_sequence.ngroups <= rows["length"].sum() / packing.CAPACITY + 6


def test_children_keep_every_piece_once():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 90, 80).tolist()
    one, other = (packing.place(sizes, rng.permutation(80).tolist(), [], 100) for _ in range(2))
    child = packing.cross(sizes, one, other, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(80)) and max(sum(sizes[i] for i in b) for b in child) <= 100


def test_site_lines_match_brute_force(spark):
    rows = [(i, f"Menu\nstory {i}\n\n Menu" + "\nrare" * (i < 3), "a" if i < 40 else None) for i in range(60)] + [(60, None, "a"), (61, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = line_dedup.without_boilerplate(docs, "source").toPandas().set_index("doc_id")
    assert found.loc[0, "text"] == "story 0\n\nrare" and found.loc[59, "text"] == "story 59\n"
    assert found.loc[0, "lines_dropped"] == 2 and found.loc[60, "text"] is None and found.loc[61, "text"] == ""


def test_lines_far_above_the_usual_share_go(spark):
    # Made-up pages: a menu on all, notices on 1 to 5 % of them, and one text copied ten times.
    notices = {f"notice {n}": n for n in range(1, 6)}
    rows = [(i, "\n".join(["Menu", *(f"line {i} {j}" for j in range(20)), *(t for t, n in notices.items() if i % 100 < n)]), "a") for i in range(1000)]
    rows += [(1000 + i, "copied\ntext", "a") for i in range(10)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source").toPandas().set_index("doc_id")
    assert found.loc[0, "text"] == "\n".join(f"line 0 {j}" for j in range(20))
    assert found["lines_dropped"].sum() == 1000 + 10 * sum(notices.values()) and found.loc[1000, "text"] == "copied\ntext"


def test_pseudonyms_are_valid_linked_and_distinct(spark):
    # Made-up card, phone and mail values.
    texts = ["4041894974608795 and 4041894974608796", "pay 4041 8949 7460 8795", "b.42@mail8.example.com", "+1 (555) 123-4567", "1.2.3.4, 300.1.1.1",
             "2024-02-29 2023-02-29", "31/12/1999", None, "", "plain"]
    out = pseudonyms.with_pseudonyms(frame(spark, texts), "k").orderBy("doc_id").toPandas()["text"].tolist()
    card, other = out[0].split(" and ")
    assert other == "4041894974608796" and card != "4041894974608795" and out[1].replace(" ", "") == "pay" + card
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    assert re.fullmatch(r"[a-z]\.\d\d@mail8\.example\.com", out[2]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[3])
    assert out[4].endswith(", 300.1.1.1") and max(map(int, out[4].split(",")[0].split("."))) < 256
    day, wrong = out[5].split()
    assert date.fromisoformat(day) and wrong == "2023-02-29" and out[7:] == [None, "", "plain"]
    days = spark.range(3000).selectExpr("id AS doc_id", "date_format(date_add(date'1990-01-01', int(id)), 'yyyy-MM-dd') AS text")
    assert pseudonyms.with_pseudonyms(days, "k").select("text").distinct().count() == 3000


def test_toxicity_holds_on_unseen_rows(spark):
    # Made-up texts; "grolk" stands for an insult and is joined to other syllables.
    rng = np.random.default_rng(2)
    def text(toxic):
        own = [f"w{n}" for n in rng.integers(0, 500, 60)]
        own[rng.integers(60)] = f"grolk{rng.integers(50)}" if toxic else "fine"
        return " ".join(own)

    labels = (np.arange(900) % 5 == 0).astype(int)
    rows = pd.DataFrame({"place": rng.random(900), "text": [text(y) for y in labels], "lang": "en", "toxic": labels})
    model = toxicity.build(rows)
    fresh = np.array([1, 0] * 50)
    scores = model.scores([text(y).encode() for y in fresh])
    assert ((scores >= 0.7) == fresh).mean() > 0.95
    out = toxicity.score(frame(spark, ODD_TEXTS), model).toPandas()
    assert len(out) == len(ODD_TEXTS) and out["toxicity"].between(0, 1).all() and not out["rejected"].any()


def test_toxicity_tells_frequent_from_stray_marks():
    # Made-up texts: clean ones may hold the insult "grolk" once, toxic ones hold it throughout.
    rng = np.random.default_rng(4)
    def text(toxic):
        own = np.array([f"w{n}" for n in rng.integers(0, 500, 300)], object)
        own[rng.choice(300, 9 if toxic else rng.integers(2), replace=False)] = "grolk"
        return " ".join(own)

    labels = (np.arange(900) % 5 == 0).astype(int)
    model = toxicity.build(pd.DataFrame({"place": rng.random(900), "text": [text(y) for y in labels], "lang": "en", "toxic": labels}))
    fresh = np.array([1, 0] * 50)
    assert ((model.scores([text(y).encode() for y in fresh]) >= 0.7) == fresh).mean() > 0.95


def test_training_sample_is_bounded_by_characters():
    # What is held at once is bounded; no row is left out.
    rows = pd.DataFrame({"turn": [0.3, 0.1, 0.2, 0.4], "text": ["x" * 50, None, "x" * 40, "x"]})
    turns = lambda characters: [part["turn"].tolist() for part in toxicity.within(rows, characters)]
    assert turns(60) == [[0.3, 0.1], [0.2, 0.4]] and turns(91) == [[0.3, 0.1, 0.2, 0.4]] and sum(turns(1), []) == [0.3, 0.1, 0.2, 0.4]


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    # Made-up texts; "grolk7" stands for an insult that 12 of 12,000 labelled texts hold.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "'en' AS lang", "concat('w', id % 97, ' w', id % 89, IF(id % 1000 = 5, ' grolk7', '')) AS text")
    told = []
    learned = toxicity.learned
    monkeypatch.setattr(toxicity, "learned", lambda summed: (told.append(summed(toxicity.count_texts, None)), learned(summed))[1])
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 1000 = 5) AS toxic"))
    assert told[0].set_index("at").loc[toxicity.BUCKETS, toxicity.VALUES[:4]].sum() == 12_000
    dirty, clean = model.scores([b"w1 w2 grolk7", b"w1 w2"])
    assert dirty > 0.7 > 0.3 > clean


def test_toxicity_without_labels(spark):
    docs = frame(spark, ODD_TEXTS)
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).where("rejected").count() == 0


@pytest.mark.parametrize("job", [
    exact_dedup.without_copies, near_dedup.without_near_copies, lambda d: packing.pack(packing.pieces(d, packing.tokenizer_file())),
    lambda d: line_dedup.without_boilerplate(d, "source"), lambda d: pseudonyms.with_pseudonyms(d, "k")])
def test_empty_tables_stay_empty(spark, job):
    assert job(frame(spark, ODD_TEXTS).limit(0)).count() == 0


def test_exact_duplicates_agree_with_sql(spark, data_root):
    import duckdb
    from tests.compare import assert_same_rows

    folder = os.path.join(data_root, "odd")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = db.execute(exact_dedup.EXACT_DUPLICATES_SQL).df()
    assert_same_rows(exact_dedup.exact_duplicates(spark, folder).toPandas(), expected)
