r"""Personal data in texts: known forms, and further identifiers learned from their surroundings.

E-mail addresses, IP addresses, payment cards and phone numbers in strict form
are found by their own rules.  They are the seeds: the words around them become
patterns such as ``call me at _``, and patterns and identifiers then vouch for
each other.  A pattern counts as much as the share of its identifiers that are
of one kind; an identifier counts as much as the patterns it stands in.  After
a few rounds, numbers and addresses in no strict form (``555 0199``,
``ann (at) example.org``) that stand in trusted patterns are personal data too.

All of it runs as DataFrame expressions.  Texts are read once; the rounds work
on the identifiers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import broadcast_if_small, row_key, written
from bibrank.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: The strict forms.  ``++`` gives nothing back, and a match may only begin where the run of
#: characters before it begins or the last match ended: neither changes what is found, both
#: keep the search linear in very long words.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser forms of identifiers that only their surroundings can give away, with the kinds they may be.
LOOSE_PATTERNS = {
    "number": r"[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9])++",
    "address": r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
}

#: Characters that a text must hold for a form to occur.
SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "number": "[0-9]", "address": r"@|[\[(]at[\])]"}

#: Different identifiers of one kind that a pattern must have been seen with.
MIN_SUPPORT = 3
#: Least share of a pattern's identifiers that are of one kind, and least trust in an identifier.
MIN_CONFIDENCE = 0.7
MIN_TRUST = 0.5
ROUNDS = 4


SPAN = "struct<start: long, end: long, value: string, before: string, after: string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        significant = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(significant, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _possible_kinds(form: str, value: Column) -> Column:
    """The kinds that a loosely written identifier may be."""
    if form == "address":
        return F.array(F.lit("email"))
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    kinds = F.array(F.when(value.rlike(r"^[0-9]+(?:[.:][0-9]+){3,7}$"), "ip"), F.when(digits.between(12, 19), "card"), F.when(digits.between(7, 15), "phone"))
    return F.filter(kinds, lambda kind: kind.isNotNull())


def _contexts(before: Column, after: Column) -> Column:
    """``a b _`` and ``b _ c`` for the words a and b before an identifier and c after it."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != "")
    last, following = words(before), words(after)
    b, a, c = F.get(last, F.size(last) - 1), F.get(last, F.size(last) - 2), F.get(following, F.lit(0))
    return F.filter(F.array(F.concat(a, F.lit(" "), b, F.lit(" _")), F.concat(b, F.lit(" _ "), c)), lambda context: context.isNotNull())


def _located(values: Column, gaps: Column) -> Column:
    """Places and values of a text's matches with the ends of the text around them; ``gaps`` are the texts between them."""
    found = F.transform(values, lambda value, i: F.struct(value.alias("value"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["before"])
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"),
                        F.right(match["before"], F.lit(60)).alias("before"), F.left(match["after"], F.lit(30)).alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(f"array<{SPAN}>").alias("spans"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(found, none, add, lambda whole: whole["spans"])


def mentions(documents: DataFrame) -> DataFrame:
    """``key, doc_id, seeds, loose``: identifiers of every text in strict form, and all others that may be some."""
    patterns = PATTERNS | LOOSE_PATTERNS
    texts = documents.select(row_key().alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select("key", "doc_id", "text", *(
        F.when(F.col("text").rlike(SIGNS[form]), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(form) for form, pattern in patterns.items()))
    parted = matched.select("key", "doc_id", *patterns, *(
        F.when(F.size(form) > 0, F.split("text", pattern, -1)).alias(f"{form}_gaps") for form, pattern in patterns.items()))
    spans = parted.select("key", "doc_id", *(
        F.when(F.size(form) > 0, _located(F.col(form), F.col(f"{form}_gaps"))).otherwise(F.array().cast(f"array<{SPAN}>")).alias(form) for form in patterns))

    def kept(form: str) -> Column:
        kinds = lambda span: F.array(F.lit(form)) if form in KINDS else _possible_kinds(form, span["value"])
        good = F.filter(form, lambda span: _valid(form, span["value"]) if form in KINDS else F.size(kinds(span)) > 0)
        return F.transform(good, lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), kinds(span).alias("kinds"), span["value"].alias("value"), span["before"].alias("before"), span["after"].alias("after")))

    return spans.select("key", "doc_id", F.concat(*map(kept, KINDS)).alias("seeds"), F.concat(*map(kept, LOOSE_PATTERNS)).alias("loose"))


def _each(found: DataFrame, column: str) -> DataFrame:
    """One row per identifier, its value without separators and with its contexts."""
    plain = F.lower(F.regexp_replace("m.value", r"[\x20()/-]", ""))
    return found.select("key", F.explode(column).alias("m")).select(
        "key", "m.start", "m.end", "m.kinds", plain.alias("value"), _contexts(F.col("m.before"), F.col("m.after")).alias("contexts"))


def _trusted_patterns(edges: DataFrame, trust: DataFrame) -> DataFrame:
    """``context, kind, confidence`` of the patterns whose identifiers are mostly of one kind."""
    support = edges.join(trust, "value").groupBy("context", "kind").agg(F.sum("trust").alias("support")).where(F.col("support") >= MIN_SUPPORT)
    return edges.join(broadcast_if_small(support), "context").groupBy("context", "kind").agg(
        (F.first("support") / F.count(F.lit(1))).alias("confidence")).where(F.col("confidence") >= MIN_CONFIDENCE)


def _trusted_values(slots: DataFrame, patterns: DataFrame) -> DataFrame:
    """``value, kind, trust`` of loosely written identifiers: the mean confidence of the surroundings they stand in."""
    open_slots = slots.where(~F.col("seed"))
    standing = (
        open_slots.select("value", "kinds", "contexts", F.explode("contexts").alias("context")).join(broadcast_if_small(patterns), "context")
        .where(F.array_contains("kinds", F.col("kind"))).groupBy("value", "kind", "contexts").agg(F.max("confidence").alias("confidence"))
        .groupBy("value", "kind").agg(F.sum("confidence").alias("confidence"))
    )
    everywhere = open_slots.join(standing.select("value").distinct(), "value", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("n_slots"))
    return standing.join(everywhere, "value").select("value", "kind", (F.col("confidence") / F.col("n_slots")).alias("trust")).where(F.col("trust") >= MIN_TRUST)


def learn_patterns(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(patterns, values)`` that the rounds end with, learned from all :func:`mentions`."""
    both = _each(found, "seeds").withColumn("seed", F.lit(True)).unionByName(_each(found, "loose").withColumn("seed", F.lit(False)))
    slots = written(both.where(F.size("contexts") > 0).groupBy("value", "contexts").agg(
        F.max("seed").alias("seed"), F.max_by("kinds", "seed").alias("kinds")), "identifier-slots")
    edges = written(slots.select("value", F.explode("contexts").alias("context")).distinct(), "identifier-contexts")
    seeds = slots.where("seed").groupBy("value", F.col("kinds")[0].alias("kind")).agg(F.lit(1.0).alias("trust"))
    patterns = written(_trusted_patterns(edges, seeds), "patterns")
    values = written(_trusted_values(slots, patterns), "learned-values")
    for _ in range(ROUNDS - 1):
        better = written(_trusted_patterns(edges, seeds.unionByName(values)), "patterns")
        if better.select("context", "kind").exceptAll(patterns.select("context", "kind")).isEmpty():
            break
        patterns, values = better, written(_trusted_values(slots, better), "learned-values")
    return patterns, values


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``(doc_id, text)``.

    ``spans`` lists ``start``, ``end`` (exclusive, in characters), ``kind``
    (email, ip, card or phone) and ``learned`` (found by its surroundings
    alone), in the order of start and kind.  Strict forms are all there, also
    where those of two kinds overlap; learned ones overlap nothing.

    Null and empty texts hold nothing.  Texts are searched whole, at any
    length.  Repeated rows are rows of their own and teach nothing more than
    one; further columns are left out, and an empty table has no rows.
    """
    found = written(mentions(documents), "identifiers")
    patterns, values = learn_patterns(found)
    learned = (
        _each(found, "loose").join(broadcast_if_small(values), "value")
        .where(F.array_contains("kinds", F.col("kind")))
        .select("key", "start", "end", "kind", F.explode("contexts").alias("context")).join(broadcast_if_small(patterns), ["context", "kind"])
        .groupBy("key", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
        .groupBy("key").agg(F.collect_list(F.struct("start", "end", "kind")).alias("learned"))
    )
    number = lambda kind: F.array_position(F.lit(list(KINDS)), kind)
    span = lambda s, kind, new: F.struct(s["start"].alias("start"), number(kind).alias("order"), s["end"].alias("end"), kind.alias("kind"), F.lit(new).alias("learned"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter("learned", lambda s: ~F.exists("seeds", lambda other: meets(s, other)) & ~F.exists(
        "learned", lambda other: meets(s, other) & ((other["start"] < s["start"]) | ((other["start"] == s["start"]) & (other["end"] > s["end"])))))
    spans = F.array_sort(F.concat(
        F.transform("seeds", lambda s: span(s, s["kinds"][0], False)),
        F.coalesce(F.transform(free, lambda s: span(s, s["kind"], True)), F.array())))
    return found.join(broadcast_if_small(written(learned, "learned-spans")), "key", "left").select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["learned"].alias("learned"))).alias("spans"))


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: strict forms counted by kind and digested, and all spans as ``kind:start:end``."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: ~s["learned"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))
