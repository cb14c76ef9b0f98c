"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_out_what_they_are_for(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [prose(80) for _ in range(60)]
    texts += [f"{prose(30)} vile rotten {prose(10)} vile rotten {prose(20)}" for _ in range(30)]
    item = prose(30)
    # Two copies of document 0 (the second with one other word), and one document with benchmark text.
    texts += [texts[0], texts[0].replace(" ", " other ", 1), f"{prose(40)} {item} {prose(10)}", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lines_removed int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in range(85)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert {"lines_removed", "mix_epoch"} <= set(mix.columns)
    left = {r.doc_id for r in mix.collect()}
    assert set(range(60)) <= left and not left & {*range(60, 90), 90, 91, 92}
