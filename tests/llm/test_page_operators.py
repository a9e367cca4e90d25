"""Small made-up pages with known results for the operators on web pages."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import extraction, url_filter, warc
from demandcast.session import work_dir

SCHEMA = "page_id long, url string, html string"


def test_hosts_rules_and_verdicts(spark):
    urls = {"https://WWW.Example.net/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "http://a.net#t": ("a.net", "", None, None), "http://a.net/b": ("a.net", "/b", "net/", "block"),
            "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], SCHEMA)
    rows = url_filter.judged(pages).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ("allow", "block")
        assert verdict is None or row.verdict == verdict


def test_models_judge_unseen_urls(spark):
    rows = [(i, f"http://s{i}.{'example.net/en/news' if i % 2 else 'net/pills'}-{i}", None) for i in range(400)]
    rows += [(1000, "http://s7.org/en/news-7", None), (1001, "http://s7.org/pills-7", None)]
    found = url_filter.judged(spark.createDataFrame(rows, SCHEMA)).where("page_id >= 1000").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "block"]


def test_differences_use_exact_counts(spark):
    # Made-up urls with more distinct runs of characters than a small table of hashed counts could hold.
    rng = np.random.default_rng(6)
    paths = ["".join(map(chr, rng.integers(97, 123, 40))) for _ in range(3000)]
    urls = [f"http://{'example.net/en' if i % 2 else 'a.net'}/{p}" for i, p in enumerate(paths)]
    rows = url_filter.judged(spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], SCHEMA))
    held = {r.a for r in rows.selectExpr("concat(host, path) AS a").where("pmod(xxhash64(a), 5) = 0").collect()}
    follows, contexts = Counter(), Counter()
    runs = lambda address: [("\0" * 4 + address + "\0")[i : i + 5] for i in range(len(address) + 1)]
    for i, url in enumerate(urls):
        for run in runs(url[7:]) if url[7:] not in held else []:
            for k in range(5):
                follows[i % 2, run[4 - k :]] += 1
                contexts[i % 2, k, run[4 - k : 4]] += 1
    for row in rows.where("page_id < 20").collect():
        total, own = 0.0, runs(row.host + row.path)
        for run in own:
            for v, sign in ((1, 1), (0, -1)):
                p = 1 / 256
                for k in range(5):
                    p = (follows[v, run[4 - k :]] + 2 * p) / (contexts[v, k, run[4 - k : 4]] + 2)
                total += sign * math.log(p)
        assert row.difference == pytest.approx(total / len(own), abs=1e-9)


def test_archives_round_trip(spark):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n" * 100, "y" * 999
    html = [long, long, other, other, None, "", long]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/ü {i}\n", h) for i, h in enumerate(html)], SCHEMA)
    folder = work_dir(spark, "warc-test")
    found = warc.captures(warc.read(warc.write(pages, folder), folder)).orderBy("page_id").collect()
    assert [r.page_id for r in found] == list(range(7))
    assert [r.response.type for r in found] == ["revisit", "revisit", *["response"] * 5]
    assert found[0].response.refers_to == found[1].response.refers_to == found[6].response.record_id
    assert [bytes(r.response.body).decode() for r in found[2:]] == [h or "" for h in html[2:]]
    assert all(r.request.type == "request" and r.metadata.type == "metadata" for r in found)


def test_archives_are_read_by_several_tasks(spark):
    folder = work_dir(spark, "warc-test")
    one = lambda i: warc.write(spark.createDataFrame([(i, "http://a/", f"<p>{i}")], SCHEMA), folder)
    names = one(0).union(one(1)).union(one(2)).union(one(3)).union(one(4))
    read = warc.read(names, folder, bodies=False).select("capture_id", F.spark_partition_id().alias("task"))
    assert read.select("capture_id").distinct().count() == 5 and read.select("task").distinct().count() > 1


def test_main_text_without_surroundings():
    page = ("<html><head><title>t</title></head><body><header>Top</header><nav><a>Menu</a></nav><article><h1>A&amp;B</h1><p>One <b>t</b>wo<br>three"
            "<p class='ad'>Buy<p>four<div class='comments'><p>me too</div></article><aside>s</aside><form>f</form><footer>&copy;</footer></body>")
    assert extraction.extract([page]) == ["A&B One two three four"]
    assert extraction.extract([None, "", "plain <i>te</i>xt", "<p>cut &amp"]) == ["", "", "plain text", "cut &"]


def test_shared_texts_are_template_outside_articles():
    pages = [f"<body><div id='x'>Welcome to the site</div><div id='y'>story {i}</div><div id='z'>All rights</div></body>" for i in range(5)]
    assert extraction.extract(pages) == [f"story {i}" for i in range(5)]
    copies = ["<body><article>same</article></body>"] * 5
    assert extraction.extract(copies) == ["same"] * 5


def test_empty_and_odd_page_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = work_dir(spark, "warc-test")
    assert extraction.with_main_text(none).count() == url_filter.judged(none).count() == 0
    assert warc.captures(warc.read(warc.write(none, folder), folder)).count() == 0
    pages = spark.createDataFrame([(i, "http://a/", "<p>x") for i in range(150)] + [(150, None, None)], SCHEMA)
    assert extraction.with_main_text(pages).groupBy("text").count().orderBy("text").collect() == [("", 1), ("x", 150)]
