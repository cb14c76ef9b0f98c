"""Benchmark decontamination by spaced-seed hashing.

A seed hashes the words at fixed places of a short stretch and ignores the
places between them, so it still matches when an ignored word was replaced.
The mask below finds every stretch of 13 words of which at most two were
replaced: some seed in it avoids both, wherever they stand.  Seeds of
benchmark items are joined with the seeds at every word of every document;
each hit fixes an alignment, which is then checked word by word.

Items too short for that stretch are looked up whole, every word in its place.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import broadcast_if_small, row_key, written
from bibrank.sources.tables import read_table

#: Word offsets that each seed hashes.
MASKS = ((0, 1, 3, 6, 7),)
WINDOW = 13
MAX_REPLACED = 2
#: Items of fewer words are too common to be found inside a text; they match a text that holds nothing else.
SHORTEST_PASSAGE = 5


def word_codes(text: str | Column) -> Column:
    """Hashes of a text's lower-case words, punctuation left out."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _seeds(codes: str) -> Column:
    """``(place, seed)`` at every word that leaves room for a mask."""
    def of(mask: tuple[int, ...]) -> Column:
        room = F.greatest(F.size(codes) - F.lit(mask[-1]), F.lit(0))
        return F.transform(F.slice(codes, F.lit(1), room),
                           lambda first, i: F.xxhash64(first, *(F.get(codes, i + offset) for offset in mask[1:])))

    return F.posexplode(of(MASKS[0])) if len(MASKS) == 1 else F.posexplode(F.flatten(F.array(*map(of, MASKS))))


def _words_only(codes: Column) -> Column:
    """``codes`` without the empty words that punctuation leaves at the ends of a text."""
    return F.filter(codes, lambda code: code != F.xxhash64(F.lit("")))


def short_item_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key, item_id)``: documents that hold all words of an item of fewer than 13, in its order."""
    items = written(benchmark.select("item_id", _words_only(word_codes("text")).alias("passage"))
                    .where(F.size("passage").between(1, WINDOW - 1)).distinct(), "short-items")
    lengths = sorted(r[0] for r in items.select(F.size("passage")).distinct().collect())  # 12 at most
    if not lengths:
        return items.select(F.lit(0).cast("long").alias("key"), "item_id")
    codes = documents.where("text IS NOT NULL").select(row_key().alias("key"), _words_only(word_codes("text")).alias("codes"))
    whole = F.when(F.size("codes") < SHORTEST_PASSAGE, F.array("codes")).otherwise(F.array().cast("array<array<bigint>>"))
    passages = lambda n: F.transform(F.slice("codes", 1, F.greatest(F.size("codes") - (n - 1), F.lit(0))), lambda _, i: F.slice("codes", i + 1, F.lit(n)))
    found = codes.select("key", F.explode(F.concat(whole, *(passages(n) for n in lengths if n >= SHORTEST_PASSAGE))).alias("passage"))
    return found.join(broadcast_if_small(items), "passage").select("key", "item_id").distinct()


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key, item_ids)``: documents that hold 13 words of a benchmark item, up to two of them replaced.

    An item of 5 to 12 words must be there whole and unchanged, and one of
    fewer words must be all that the document says.  Null and empty texts on
    either side match nothing.  Where a document ends within a stretch, the
    words beyond its end count as replaced.
    """
    items = written(benchmark.select("item_id", word_codes("text").alias("item")).where(F.size("item") >= WINDOW).distinct(), "benchmark-items")
    item_seeds = broadcast_if_small(
        items.select("item_id", _seeds("item").alias("item_place", "seed")).distinct())
    keyed = documents.select(row_key().alias("key"), "text").where("text IS NOT NULL")
    hits = written(
        keyed.select("key", word_codes("text").alias("codes")).select("key", _seeds("codes").alias("place", "seed"))
        .join(item_seeds, "seed")
        .select("key", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "seed-hits")
    hit_documents = keyed.join(broadcast_if_small(hits.select("key").distinct()), "key", "left_semi").dropDuplicates(["key"])
    same = F.transform("item", lambda code, i: F.when(
        (i + F.col("shift") >= 0) & (F.get("codes", F.greatest(i + F.col("shift"), F.lit(0))) == code), 1).otherwise(0))
    matched = F.exists(
        F.sequence(F.lit(1), F.size("same") - (WINDOW - 1)),
        lambda start: F.aggregate(F.slice("same", start, F.lit(WINDOW)), F.lit(0), lambda a, b: a + b) >= WINDOW - MAX_REPLACED)
    return (
        hit_documents.select("key", word_codes("text").alias("codes")).join(hits, "key").join(broadcast_if_small(items), "item_id")
        .select("key", "item_id", same.alias("same")).where(matched).select("key", "item_id")
        .unionByName(short_item_overlaps(documents, benchmark))
        .groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that overlap a benchmark item; columns and repeated rows stay as they are."""
    found = broadcast_if_small(written(benchmark_overlaps(documents, benchmark).select(F.col("key").alias("__row_key")), "contaminated"))
    return documents.withColumn("__row_key", row_key()).join(found, "__row_key", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it overlaps: ``doc_id, contaminated, item_ids``."""
    documents = read_table(spark, tables_dir, "documents")
    found = broadcast_if_small(written(benchmark_overlaps(documents, read_table(spark, tables_dir, "benchmark")), "overlaps"))
    return documents.select("doc_id", row_key().alias("key")).join(found, "key", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array()).alias("item_ids"))
