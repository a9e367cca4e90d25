"""The whole corpus pipeline on a small folder of made-up documents."""

import numpy as np

import corpus_pipeline


def test_pipeline_drops_what_each_stage_must(spark, tmp_path):
    rng = np.random.default_rng(11)
    text = lambda n=120: " ".join(f"w{i}" for i in rng.integers(0, 3000, n))
    rows = [(i, text(), "en", "s") for i in range(400)]
    # "grolk" stands for an insult.
    rows += [(1000 + i, " ".join(["grolk", text(20)] * 6), "en", "s") for i in range(120)]
    leaked = text(30)
    rows += [(2000, "  " + rows[7][1].replace(" ", "\n"), "en", "s"), (2001, rows[8][1] + " more", "en", "s"), (2002, f"{text()} {leaked} {text()}", "en", "s"),
             (2003, None, None, None), (2004, "", None, None), (2005, text(9000), "en", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(1000 <= i < 2000)) for i, *_ in rows if i < 1100]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed["doc_id"])
    assert not kept & set(range(1000, 2000)) and 2002 not in kept
    assert len(kept & {7, 2000}) == 1 and len(kept & {8, 2001}) == 1 and len(kept & {2003, 2004}) == 1 and 2005 in kept
    assert len(kept & set(range(400))) >= 397
    ends = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert ends.sum().max() <= 2048 and (packed["doc_id"] == 2005).sum() > 4
