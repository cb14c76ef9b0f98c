"""The training-text operators against brute force on small rows, odd ones included.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bibrank.llm import class_lm, decontamination, embedding_join, html_text, language_id, line_dedup, mixing, ngram_join, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, source string, key string, seed double"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(f'{seed}-{i}').randrange(4000)}" for i in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, shared = prose(1, 120), prose(2, 40)
    near = [*base[:60], "other", *base[61:]]
    return [
        " ".join(base), " ".join(near), " ".join(base), None, "", " \t\n ", "one two three", "one two three", "é ü   x",
        " ".join(prose(3, 50) + shared + prose(4, 30)), "\n".join([" ".join(prose(5, 20)), " ".join(shared), "short line"]),
        " ".join(prose(6, 35)), " ".join(prose(6, 34)), " ".join(["same"] * 80), " ".join(prose(7, 30_000)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "k", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all here", None, None, None)], SCHEMA).repartition(3)


def split(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_brute_force(documents):
    rows = documents.select("doc_id", "text").collect()
    seen = Counter(tuple(w[i:i + 35]) for w in map(split, (r.text for r in rows)) for i in range(len(w) - 34))
    want = Counter()
    for r in rows:
        words, gone = split(r.text), set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[r.doc_id, " ".join(w.decode() for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    assert Counter(map(tuple, repeated_passages.drop_repeated_passages(documents).collect())) == want


def jaccard(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in (split(a), split(b))]
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_near_copies_equal_brute_force(documents):
    got = {r.doc_id: r.class_id for r in ngram_join.near_copy_classes(documents).collect()}
    rows = [r for r in documents.dropDuplicates().collect() if r.doc_id is not None]
    want = {r.doc_id: r.doc_id for r in rows}
    for a, b in combinations(sorted(rows, key=lambda r: r.doc_id), 2):
        if jaccard(a.text, b.text) >= 0.8:
            want[b.doc_id] = min(want[b.doc_id], want[a.doc_id])
    assert {k: v for k, v in got.items() if k is not None} == want
    kept = {r.doc_id for r in ngram_join.drop_near_copies(documents).collect()}
    assert kept == {i for i, c in want.items() if i == c} | {None}


def test_every_link_between_different_texts_is_counted(spark, monkeypatch):
    # Made-up texts: copies of one base with a few words changed, one of them twice, and an unrelated text.
    monkeypatch.setattr(ngram_join, "PART_TEXTS", 7)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{k}" if i in changed else w for i, w in enumerate(base))
             for k in range(30) for changed in [rng.sample(range(200), k % 6)]]
    texts += [texts[7], "a text of its own with more than five words"]
    got = {r.doc_id: r.n_links for r in ngram_join.near_copy_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: sum(jaccard(t, other) >= 0.8 for other in set(texts) - {t}) for i, t in enumerate(texts)}


def test_texts_edited_from_one_base_are_one_class(spark, monkeypatch):
    # Made-up texts: each variant resembles the base, but not the other variants.
    monkeypatch.setattr(ngram_join, "PART_TEXTS", 150)
    base, rows = prose(40, 600), []
    for i in range(400):
        at = random.Random(i).sample(range(0, 600, 6), 10)
        rows.append((i, " ".join(f"v{i}" if j in at else w for j, w in enumerate(base))))
    assert jaccard(rows[0][1], rows[1][1]) < 0.8 <= jaccard(" ".join(base), rows[0][1])
    docs = spark.createDataFrame([*rows, (400, " ".join(base))], "doc_id long, text string")
    assert [r.doc_id for r in ngram_join.drop_near_copies(docs).collect()] == [0]


def test_one_row_is_left_of_copies_that_share_an_id(spark):
    texts = [[" ".join([*prose(i, 100), end]) for end in ("a", "b")] for i in (50, 51)]
    rows = [(1, texts[0][0]), (1, texts[0][0]), (1, texts[0][1]), (None, texts[1][0]), (None, texts[1][1]), (2, ""), (2, "")]
    left = ngram_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.doc_id for r in left.collect()) == {1: 1, None: 1, 2: 2}


def test_common_counts_equal_intersections():
    sets = [np.unique(np.random.default_rng(i).integers(0, 9000, 3000 * (i % 3))).astype(np.uint64) for i in range(12)]
    for left, right in ((sets, sets), (sets[:5], sets[5:])):
        assert ngram_join.common_counts(left, right).tolist() == [[np.intersect1d(a, b).size for b in right] for a in left]


def test_bayesian_pruning_keeps_pairs_at_the_threshold():
    least = ngram_join.least_matches()
    assert least == sorted(least) and all(need < 0.8 * 8 * (i + 1) for i, need in enumerate(least))


def test_line_blocks_go_from_the_later_document(spark):
    lines = [" ".join(prose(i, 8)) for i in range(20)]
    rows = [(1, "\n".join(lines[:6])), (2, "\n".join([lines[10], *lines[1:4], "tail"])), (3, "\n".join([lines[4], lines[11], lines[2]])), (4, None), (5, ""), (1, "\n".join(lines[:6]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: f"{lines[10]}\ntail", 3: rows[2][1], 4: None, 5: ""}
    assert line_dedup.longest_increasing([3, 1, 2, 5, 4]) == [1, 2, 4]


def test_short_and_unspaced_lines_go_with_their_block(spark):
    verse = "\n".join(["A list", "", *(" ".join(prose(i, 3)) for i in range(5)), " ".join(prose(60, 12)), "The end"])
    chinese = "春眠不觉晓处处闻啼鸟\n夜来风雨声花落知多少"
    rows = [(1, verse), (2, verse), (3, f"\n{verse}\nmore\n"), (4, chinese), (5, f"{chinese}\n新"), (6, "A list\nof mine")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, got.collect())) == {1: verse, 2: "", 3: "\nmore\n", 4: chinese, 5: "新", 6: "A list\nof mine"}


def test_blocks_go_whose_lines_have_other_first_documents(spark):
    a, b, c = (" ".join(prose(70 + i, 6)) for i in range(3))
    rows = [(1, a), (2, f"x\n{b}"), (3, f"{c}\ny"), (4, f"{a}\n{b}\n{c}"), (5, f"new\n{a}\n{b}\n{c}\nend")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, got.collect())) == {**dict(rows), 5: "new\nend"}


def test_decontamination_tolerates_two_replaced_words(spark):
    item = prose(9, 30)
    part = item[5:18]
    changed = [w if i not in (3, 9) else "x" for i, w in enumerate(part)]
    three = [w if i not in (3, 6, 9) else "x" for i, w in enumerate(part)]
    docs = spark.createDataFrame([(1, " ".join(["a", *part, "b"])), (2, " ".join(["c", *changed]).upper()), (3, " ".join(three)),
                                  (4, " ".join(item[:10])), (5, None), (6, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 6


def test_short_items_are_matched_whole(spark):
    docs = spark.createDataFrame([(1, "So, who wrote the first novel? Nobody."), (2, "who wrote the second first novel"), (3, "(Forty two)"), (4, "forty two apples"),
                                  (5, "who wrote the first"), (6, None), (7, "..."), (8, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote the first novel?"), (2, "Forty two."), (3, ""), (4, "?!")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench)
    assert sorted(r.item_ids for r in found.collect()) == [[1], [2]]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 4, 5, 6, 7, 8}


def test_toxic_words_are_learned_and_located(spark):
    def text(i: int, toxic: bool) -> str:
        words = prose(i, 60)
        return " ".join([*words[:30], "Vile,", "rotten", *words[30:]] if toxic else words)

    docs = spark.createDataFrame([(i, text(i, i % 3 == 0), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.toxic_passages(docs, model).collect()
    assert len(rows) == 302 and all((r.predicted == 1) == (r.doc_id < 900 and r.doc_id % 3 == 0) for r in rows)
    assert all("rotten" in r.passages[0].text for r in rows if r.predicted)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.toxic_passages(docs, toxicity.fit_toxicity(docs, labels.limit(0))).where("predicted = 1").isEmpty()


def test_maximal_segments():
    assert toxicity.maximal_segments([0, 2, 50], [2.0, 3.0, 1.0], -0.5) == [(0, 2, 4.5), (50, 50, 1.0)]


def test_base_scores_equal_brute_force(documents):
    rows = documents.select("doc_id", "text").collect()
    tokens = {i: [*split((r.text or "")), None] for i, r in enumerate(rows)}
    counts = Counter(t for own in tokens.values() for t in own)
    total = sum(counts.values())
    want = Counter((r.doc_id, len(tokens[i]), round(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]), 4)) for i, r in enumerate(rows))
    got = class_lm.score_texts(documents, F.lit(True)).collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.train_tokens == total and r.n_known == r.n_tokens and r.score <= 0 for r in got)


def test_exchange_separates_two_vocabularies():
    pairs = np.zeros((8, 8))
    pairs[:4, :4] = pairs[4:, 4:] = 5
    classes = class_lm.exchange_classes(pairs, 2)
    assert len(set(classes[:4])) == len(set(classes[4:])) == 1 and classes[0] != classes[4]


def test_every_repeated_word_gets_a_class_of_its_own_language(spark, monkeypatch):
    # Made-up texts in two vocabularies; only the twenty most common words are clustered first.
    monkeypatch.setattr(class_lm, "FIRST_WORDS", 20)
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 100)
    draw = lambda i: [f"{'ab'[i % 2]}{int(300 * random.Random(f'{i}-{j}').random() ** 2)}" for j in range(60)]
    docs = spark.createDataFrame([(i, " ".join(draw(i))) for i in range(400)] + [(400, None), (401, "")], "doc_id long, text string")
    model, chosen = class_lm.fit_classes(docs.where("doc_id < 300"))
    assert len(model.words) == 100 and chosen.count() > 500
    assert chosen.where(f"(n >= {class_lm.MIN_COUNT}) != (class < {class_lm.CLASSES})").isEmpty()
    ids = {w: next(class_lm._sequences(pa.array([w])))[0][1] for w in {w for i in range(300) for w in draw(i)}}
    classes = {r.word: r["class"] for r in chosen.collect()}
    sides = Counter((classes[h], w[0]) for w, h in ids.items() if classes[h] < class_lm.CLASSES)
    assert sum(max(sides[c, "a"], sides[c, "b"]) for c in range(class_lm.CLASSES)) > 0.97 * sum(sides.values())
    got = class_lm.score_texts(docs, F.col("doc_id") < 300).where("doc_id >= 300 AND doc_id < 400").agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] / got[1] > 0.2


def test_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 40)[:30] + ["x", "y", "x"])) for i in range(40)], "doc_id long, text string")
    model, chosen = class_lm.fit_classes(docs)
    rows = chosen.toPandas()
    n, classes = np.append(rows.n, 0), np.append(rows["class"], class_lm.CLASSES)
    assert np.allclose((model.emission[:, classes] * (n + (classes == class_lm.CLASSES))).sum(1), 1)


def test_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in class_lm.score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 32))
    vectors = np.concatenate([base, base[:15] + 0.2 * rng.standard_normal((15, 32)), 3 * base[:5], base[:5]])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    rows = [(i, v if isinstance(v, list) or v is None else v.tolist(), "x") for i, v in enumerate([*vectors, *odd])]
    got = {r.vec_id: r for r in embedding_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(1).tolist() + [0] * len(odd)
    assert all(got[int(i)].component_id == got[int(j)].component_id for i, j in zip(*np.nonzero(linked)))
    assert sum(r.kept for r in got.values()) == len({r.component_id for r in got.values()})


def test_crowded_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "PART_VECTORS", 50)
    vectors = np.ones(32) + 0.05 * np.random.default_rng(5).standard_normal((400, 32))
    got = embedding_join.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(399, 0)}
    cell = spark.range(800).selectExpr("7L cell", "id % 400 node", "id < 400 home")
    groups = embedding_join.in_parts(cell).groupBy("home_part", "visitor_part").agg(F.collect_list(F.struct("node", "home")).alias("rows")).collect()
    met = Counter((a.node, b.node) for g in groups for a in g.rows if a.home for b in g.rows if not b.home)
    assert len(met) == 400 * 400 and set(met.values()) == {1} and max(len(g.rows) for g in groups) < 200


def test_a_crowded_cell_sends_each_vector_a_few_times(spark):
    cell = spark.range(80_000).selectExpr("7L cell", "id % 40000 node", "id < 40000 home")
    assert embedding_join.in_parts(cell).count() <= 2 * 80_000


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>Plain &amp; simple text", "Plain & simple text"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>T</h1><p>a <b>b</b>c<br>d</p><div class='ad'>Buy</div><p>e</p><section id=comments><p>Nice!</p></section></article><footer>f</footer>", "T a bc d e"),
    ("<div class=menu><ul><li><a>x</a></ul></div><div><p>Long enough main text here.</p><p>More.</p></div><div class='cookie-notice'>We use cookies</div><script>if (a</script>", "Long enough main text here. More."),
    ("<article><h1><a href=x>A linked headline</a></h1><p>Text.</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a></ul></article>",
     "A linked headline Text. One Two Three Four"),
    ("<article><p>First.<p class=ad>Buy this<p>Second.<ul><li class=ad><p>Buy that<li>Third.</ul></article>", "First. Second. Third."),
    ("<article><p>First.</p><div class='related-work'>Earlier studies.</div><div class='related-posts'>More posts</div></article>", "First. Earlier studies."),
    (f"<body><div><p>{'long ' * 60}</p><div class=advert>Buy</div><p>Short end.</p></div></body>", f"{'long ' * 60}Short end."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_hundreds_of_languages_are_told_apart(spark):
    """250 made-up languages, each with words of its own, and a table without pages."""
    def text(language: int, seed: int) -> str:
        words = random.Random(language)
        lexicon = ["".join(words.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
        return " ".join(random.Random(f"{language}-{seed}").choices(lexicon, k=60))

    languages, model = language_id.fit_trigrams(spark.createDataFrame([(text(i, 0), f"l{i:03}") for i in range(250)], "text string, lang string"))
    assert len(languages) == 250
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(i, None, f"<html><body><article><p>{text(i, 1)}</p></article></body></html>") for i in range(250)], schema)
    assert all(r.language == f"l{r.page_id:03}" for r in language_id.page_languages(pages, languages, model).collect())
    assert language_id.page_languages(spark.createDataFrame([], schema), languages, model).collect() == []


def test_languages_fuse_text_and_address(spark):
    texts = spark.createDataFrame([("the cat and the dog with them", "en"), ("der hund und die katze nicht", "de"), (None, "en"), ("x", None)], "text string, lang string")
    page = "<html lang='{}'><body><p>{}</p></body></html>"
    rows = [(i, f"http://a.example.de/{i}", page.format("de", "die katze und der hund")) for i in range(8)]
    rows += [(20, "http://a.example.de/x", "<p>12</p>"), (21, None, page.format("en", "the dog and the cat")), (22, None, None)]
    languages, model = language_id.fit_trigrams(texts)
    got = {r.page_id: r.language for r in language_id.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), languages, model).collect()}
    assert len(got) == 11 and got[0] == got[20] == "de" and got[21] == "en"


def test_mixing_keeps_every_document_and_the_limit(spark):
    rows = [(i, " ".join(prose(i, 20)), "big" if i < 300 else "small" if i < 340 else None) for i in range(350)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = Counter(r.doc_id for r in mixing.mix_sources(docs, max_repeats=3.0).collect())
    assert set(uses) == set(range(350)) and max(uses.values()) == 3
    assert all(uses[i] == 1 for i in range(300))
    assert mixing.mix_sources(docs.limit(0)).isEmpty()
    blank = docs.unionByName(spark.createDataFrame([(900 + i, t, "blank") for i, t in enumerate(["", " \t\n", None])], docs.schema))
    assert all(n == 1 for i, n in Counter(r.doc_id for r in mixing.mix_sources(blank).collect()).items() if i >= 900)


@pytest.mark.parametrize("run", [
    repeated_passages.drop_repeated_passages, ngram_join.near_copy_classes, line_dedup.drop_repeated_lines,
    lambda d: class_lm.score_texts(d, F.lit(True)), lambda d: embedding_join.near_vectors(d.selectExpr("doc_id vec_id", "array(1D) embedding")),
])
def test_empty_tables(documents, run):
    assert run(documents.where("false")).isEmpty()
