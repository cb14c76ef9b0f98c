"""Cut a folder of bibliography XML files into records, in parallel splits.

A record of tag T runs from its start tag ``<T`` (followed by white space
or ``>``) through the first later ``</T>``.  It is kept only if no start tag
of any record tag comes before that end tag and the file does not end
first.  Records never span files, and the result is the same whatever the
input split size or compression.

How the scan works:

1. The text source reads each file in parallel splits, cut in front of every
   end tag rather than at line ends, so files without line ends are split too
   and white space stays as it is.
2. Each task reads its splits once, in order, and returns the records that lie
   whole inside a split.  Text between records is dropped at once.
3. Only the edges of a split are left: the text before its first start tag and
   the record still open at its end.  With its length they make one row per
   split, from which records across splits are stitched and offsets inside a
   file are summed.  The text of whole records is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibrank.session import materialize

# The ten record element names of the bibliography format.
RECORD_TAGS = (
    "article", "inproceedings", "proceedings", "book", "incollection",
    "phdthesis", "mastersthesis", "www", "person", "data",
)
# The record types the ranking reads by default.
PUBLICATION_TAGS = ("article", "inproceedings")

_TAG_ALTERNATION = "|".join(RECORD_TAGS)
# A start tag (name in group 1) or an end tag (name in group 2).
_TAG = re.compile(rf"<(?:({_TAG_ALTERNATION})[ \t\n\x0b\f\r>]|/({_TAG_ALTERNATION})>)")
# What the text source cuts at: it never lies inside a start tag's name.
_CUT = "</"
# Splits (a path and two numbers each) that a broadcast may hold.
MAX_BROADCAST_SPLITS = 1_000_000

_PIECES = "path string, block long, rel long, tag string, status string, xml string"
_EDGES = "path string, block long, chars long, has_start boolean, head string, tag string, rel long, tail string"


class _Split:
    """What one split holds, read piece by piece.

    ``tag`` names the record that is open, ``rel`` its offset in the split and
    ``text`` what was read of it.  ``head`` is the text before the first start
    tag; a file's first split needs none, as no record is open before it.
    """

    def __init__(self, path: str, block: int):
        self.path, self.block = path, block
        self.chars, self.has_start = 0, False
        self.head: list[str] = []
        self.tag, self.rel, self.text = None, None, []

    def read(self, text: str) -> Iterator[tuple]:
        """Take in the next text; yields ``(rel, tag, status, xml)`` of every record that it ends."""
        begin = 0
        for found in _TAG.finditer(text):
            start, end = found.groups()
            if start:
                if self.tag:
                    yield self.rel, self.tag, "unclosed", None
                begin = found.start()
                if not self.has_start:
                    self._keep_head(text[:begin])
                self.has_start = True
                self.tag, self.rel, self.text = start, self.chars + begin, []
            elif self.tag and end == self.tag:
                yield self.rel, self.tag, "ok", "".join([*self.text, text[begin:found.end()]])
                self.tag, self.rel, self.text = None, None, []
        if self.tag:
            self.text.append(text[begin:])
        if not self.has_start:
            self._keep_head(text)
        self.chars += len(text)

    def _keep_head(self, text: str) -> None:
        if self.block:
            self.head.append(text)

    def edges(self) -> tuple:
        return (self.path, self.block, self.chars, self.has_start, "".join(self.head),
                self.tag, self.rel, "".join(self.text) if self.tag else None)


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Split, list[tuple], bool]]:
    """Each split's records as they end, and whether the split itself has ended."""
    split = None
    for batch in batches:
        paths = batch.column("path").dictionary_encode()
        blocks = batch.column("block").to_numpy()
        changes = np.flatnonzero((np.diff(paths.indices.to_numpy()) != 0) | (np.diff(blocks) != 0)) + 1
        for first, end in zip([0, *changes], [*changes, len(blocks)]):
            if first == end:
                continue
            path, block = paths[first].as_py(), int(blocks[first])
            text = _CUT.join(batch.column("value").slice(first, end - first).to_pylist())
            if split is None or (split.path, split.block) != (path, block):
                if split is not None:
                    yield split, [], True
                split = _Split(path, block)
                # Only the beginning of a file does not follow a cut.
                text = text if block == 0 else _CUT + text
            else:
                text = _CUT + text
            yield split, list(split.read(text)), False
    if split is not None:
        yield split, [], True


def _whole_records(tags: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, records, _ in _read_splits(batches):
            wanted = [r for r in records if r[1] in tags]
            if wanted:
                rel, tag, status, xml = zip(*wanted)
                yield pa.record_batch({
                    "path": pa.array([split.path] * len(wanted), pa.string()),
                    "block": pa.array([split.block] * len(wanted), pa.int64()),
                    "rel": pa.array(rel, pa.int64()), "tag": pa.array(tag, pa.string()),
                    "status": pa.array(status, pa.string()), "xml": pa.array(xml, pa.string())})
    return cut


def _split_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = [column.split()[0] for column in _EDGES.split(", ")]
    for split, _, ended in _read_splits(batches):
        if ended:
            yield pa.record_batch([pa.array([v], t) for v, t in zip(split.edges(), types)], names=names)


def qualified_root(spark: SparkSession, folder: str) -> str:
    """The folder's address, percent-encoded as in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub(r"^file:/+", "file:/", fs.makeQualified(path).toUri().toString()).rstrip("/")


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """The readable path below ``folder`` of the address in column ``path``."""
    root = qualified_root(spark, folder) + "/"
    source = F.regexp_replace("path", "^file:/+", "file:/")
    below = F.when(source.startswith(root), F.substring(source, len(root) + 1, 1 << 30)).otherwise(source)
    # A plus sign stands for itself in a path.
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_pieces(spark: SparkSession, folder: str, encoding: str = "UTF-8",
                path_glob: str | None = None, files: list[str] | None = None) -> DataFrame:
    """The text of every file below ``folder`` (plain or compressed), cut at every ``</``.

    Columns: ``path`` (the file's address), ``block`` (byte offset of the split
    a piece was read in) and ``value`` (decoded with ``encoding``; bytes that
    are no UTF-8 become replacement characters).  The pieces of a split are in
    order.  With ``files``, only those files are read.
    """
    if encoding.upper().startswith(("UTF-16", "UTF-32", "UTF16", "UTF32")):
        raise ValueError(f"{encoding} is not supported: text is cut at single bytes")
    reader = spark.read.option("lineSep", _CUT).option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.text(files) if files is not None else reader.text(folder)
    value = F.make_valid_utf8("value")
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        value = F.decode(F.col("value").cast("binary"), encoding)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), value.alias("value"))


def _located_edges(edges: DataFrame) -> DataFrame:
    """Edges with their split's offset in the file, the record open before it, and whether start tags follow."""
    in_file = Window.partitionBy("path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    later = in_file.rowsBetween(1, Window.unboundedFollowing)
    return edges.select(
        "*",
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("char_base"),
        F.last(F.when(F.col("has_start"), F.struct("block", "tag")), ignorenulls=True).over(earlier).alias("before"),
        F.coalesce(F.max("has_start").over(later), F.lit(False)).alias("starts_after"),
    )


def _stitched_records(edges: DataFrame) -> DataFrame:
    """The records that are open at the end of a split, with the text that later splits add."""
    tails = edges.where("tag IS NOT NULL").select(
        "path", F.col("block").alias("owner"), "block", (F.col("char_base") + F.col("rel")).alias("rec_offset"),
        "tag", "starts_after", F.col("tail").alias("text"))
    heads = edges.where("before.tag IS NOT NULL").select(
        "path", F.col("before.block").alias("owner"), "block", F.lit(None).cast("long").alias("rec_offset"),
        F.lit(None).cast("string").alias("tag"), F.lit(None).cast("boolean").alias("starts_after"), F.col("head").alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("block", "text")))
    whole = tails.unionByName(heads).groupBy("path", "owner").agg(
        F.max("rec_offset").alias("rec_offset"), F.max("tag").alias("tag"), F.max("starts_after").alias("starts_after"),
        F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"))
    end = F.expr("instr(text, concat('</', tag, '>'))")
    return whole.select(
        "path", "rec_offset", "tag",
        F.when(end > 0, "ok").when(F.col("starts_after"), "unclosed").otherwise("truncated").alias("status"),
        F.when(end > 0, F.substring("text", F.lit(1), end + F.length("tag") + 2)).alias("xml"))


def scan_record_status(spark: SparkSession, folder: str, tags: Sequence[str] = RECORD_TAGS,
                       encoding: str = "UTF-8", path_glob: str | None = None,
                       files: list[str] | None = None) -> DataFrame:
    """Every start tag of the wanted ``tags``: ``file_path, rec_offset, tag, status, xml``.

    ``file_path`` is relative to ``folder`` and ``rec_offset`` the 0-based
    character offset of the start tag's ``<``.  ``status`` is ``ok``,
    ``unclosed`` (another start tag comes first) or ``truncated`` (the file
    ends first); ``xml`` is the text of an ``ok`` record, else null.  The edges
    of the splits are read at once, the records when the result is.
    """
    tags = tuple(tags)
    pieces = read_pieces(spark, folder, encoding, path_glob, files)
    edges = materialize(_located_edges(pieces.mapInArrow(_split_edges, _EDGES)))
    bases = edges.select("path", "block", "char_base")
    if bases.limit(MAX_BROADCAST_SPLITS + 1).count() <= MAX_BROADCAST_SPLITS:
        bases = F.broadcast(bases)
    whole = pieces.mapInArrow(_whole_records(tags), _PIECES).join(bases, ["path", "block"]).select(
        "path", (F.col("char_base") + F.col("rel")).alias("rec_offset"), "tag", "status", "xml")
    stitched = _stitched_records(edges).where(F.col("tag").isin(*tags))
    return whole.unionByName(stitched).select(
        _relative_path(spark, folder).alias("file_path"), "rec_offset", "tag", "status", "xml")


def scan_records(spark: SparkSession, folder: str, tags: Sequence[str] = PUBLICATION_TAGS,
                 encoding: str = "UTF-8", path_glob: str | None = None,
                 files: list[str] | None = None) -> DataFrame:
    """Kept records of the wanted ``tags``: ``file_path, rec_offset, tag, xml``."""
    found = scan_record_status(spark, folder, tags, encoding, path_glob, files)
    return found.where(F.col("status") == "ok").drop("status")
