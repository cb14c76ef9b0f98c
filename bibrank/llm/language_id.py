"""Language identification by Bayesian fusion of evidence.

Four pieces of evidence are combined for a web page: the likelihood of its
text under a letter-trigram model of each language, the language its markup
declares, the suffix of its address, and what its host otherwise publishes.
How far a declaration can be trusted, and what a host publishes, are soft
counts over all pages, summed by grouped aggregation.  A host's distribution
is smoothed towards that of its domain, the domain's towards that of its
address suffix, and the suffix's towards all pages, so hosts with few pages
borrow from their surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.html_text import main_text
from bibrank.llm.keys import MAX_BROADCAST_ROWS, keep_batches_small, written
from bibrank.sources.tables import read_table

TRIGRAM_BUCKETS = 1 << 14
#: Neighbouring trigrams repeat each other's evidence; their summed log-likelihood is divided by this.
OVERLAP = 3.0
#: Pages that each level of the address weighs as much as the level above it.
PRIOR_PAGES = 5.0
#: A language whose text likelihood is smaller than the best one's by this factor (as a logarithm) cannot win by other evidence.
OUT_OF_REACH = 100.0


def _trigrams(text: str) -> np.ndarray:
    letters = np.frombuffer(f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} ".encode(), np.uint8).astype(np.int64)
    return ((letters[:-2] * 961 + letters[1:-1]) * 961 + letters[2:]) % 1_000_003 % TRIGRAM_BUCKETS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            own = counts.setdefault(lang, np.zeros(TRIGRAM_BUCKETS, np.int64))
            own += np.bincount(_trigrams(text), minlength=TRIGRAM_BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int64()), "n": own[used]})


def fit_trigrams(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities from ``(text, lang)``.

    Every language that occurs is told apart; each takes 128 KB of the model, which Spark's driver holds.
    """
    rows = keep_batches_small(texts).select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = written(rows.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "trigrams")
    by_language = counted.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
    found = {row.lang: (row.buckets, row.counts) for row in by_language.toLocalIterator()}
    languages = sorted(found)
    counts = np.full((len(languages), TRIGRAM_BUCKETS), 0.5)
    for own, language in zip(counts, languages):
        buckets, n = found.pop(language)
        own[buckets] += n
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _declared() -> Column:
    """The main part of the language that the page's root element declares, in lower case; empty if none."""
    return F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))


def page_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``page_id, url, language, probability`` of every page of ``(page_id, url, html)``.

    Null and empty pages, and pages without an address, are judged by the
    evidence that is left; very long pages are read whole.  Repeated rows share
    one result each, and of equally likely languages the last in alphabetical
    order is taken.  Without any known language both results are null.
    """
    base = pages.select("page_id", "url", "html")
    if not languages:
        return base.select("page_id", "url", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within, logs = [], []
            for html in batch.column("html").to_pylist():
                own = model @ np.bincount(_trigrams(main_text(html)), minlength=TRIGRAM_BUCKETS) / OVERLAP
                own -= own.max()
                within.append(np.flatnonzero(own > -OUT_OF_REACH).astype(np.int32))
                logs.append(own[within[-1]])
            yield pa.record_batch({"key": batch.column("key"), "host": batch.column("host"), "declared": batch.column("declared"),
                                   "languages": pa.array(within, pa.list_(pa.int32())), "likelihood": pa.array(logs, pa.list_(pa.float64()))})

    key = F.xxhash64("page_id", "url", "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    scored = written(
        keep_batches_small(base).select(key.alias("key"), host.alias("host"), _declared().alias("declared"), "html")
        .mapInArrow(likelihoods, "key long, host string, declared string, languages array<int>, likelihood array<double>").dropDuplicates(["key"]), "page-likelihoods")
    total = F.aggregate("likelihood", F.lit(0.0), lambda a, x: a + F.exp(x))
    addressed = scored.select(
        "key", "host", "declared", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"),
        total.alias("total"), F.arrays_zip("languages", "likelihood").alias("evidence"))
    rows = addressed.select("key", "host", "declared", "domain", "suffix", "total", F.inline("evidence").alias("language", "log"))
    rows = rows.withColumn("p", F.exp("log") / F.col("total")).drop("total")

    def level(*by: str) -> DataFrame:
        return rows.groupBy(*by, "language").agg(F.sum("p").alias("_".join(["n", *by])))

    overall = level().withColumn("all_pages", F.lit(float(max(1, scored.count()))))
    joined = rows.join(F.broadcast(overall), "language")
    few = scored.select("declared").distinct().count() * len(languages) <= MAX_BROADCAST_ROWS
    joined = joined.join(F.broadcast(level("declared")) if few else level("declared"), ["declared", "language"])
    for name in ("suffix", "domain", "host"):
        joined = joined.join(level(name), [name, "language"]).join(addressed.groupBy(name).agg(F.count(F.lit(1)).alias(f"size_{name}")), name)
    prior = (F.col("n") + 1) / (F.col("all_pages") + len(languages))
    trust = (F.col("n_declared") - F.col("p") + F.lit(0.1)) / (F.col("n") + 1)
    for name in ("suffix", "domain", "host"):
        others = F.greatest(F.col(f"n_{name}") - F.col("p"), F.lit(0.0))
        prior = (others + PRIOR_PAGES * prior) / (F.col(f"size_{name}") - 1 + PRIOR_PAGES)
    fused = joined.select("key", "language", (F.col("log") + F.log(prior) + F.log(F.greatest(trust, F.lit(1e-9)))).alias("score"))
    best = fused.groupBy("key").agg(F.max(F.struct("score", "language")).alias("best"), F.collect_list("score").alias("scores"))
    names = F.array(*map(F.lit, languages))
    result = best.select(F.col("key").alias("__key"), F.get(names, F.col("best.language")).alias("language"),
                         (1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("best.score")))).alias("probability"))
    return base.select("page_id", "url", key.alias("__key")).join(result, "__key").drop("__key")


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with a text model learned from the documents' languages."""
    return page_languages(read_table(spark, tables_dir, "pages"), *fit_trigrams(read_table(spark, tables_dir, "documents")))
