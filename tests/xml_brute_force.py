"""Brute-force, single-machine statements of the XML rules, for tests only."""

from __future__ import annotations

import gzip
import os
import re

import pyarrow.parquet as pq

RECORD_TAGS = ("article", "inproceedings", "proceedings", "book", "incollection",
               "phdthesis", "mastersthesis", "www", "person", "data")
_START = re.compile(r"<(" + "|".join(RECORD_TAGS) + r")(?=[\s>])")


def file_texts(tables_dir: str) -> dict[str, str]:
    table = pq.read_table(f"{tables_dir}/bib_xml_chunks.parquet").to_pandas()
    table = table.sort_values(["file_path", "chunk_no"])
    return {path: "".join(group["text"]) for path, group in table.groupby("file_path")}


def write_folder(texts: dict[str, str], folder: str, compress: bool = False) -> str:
    for path, text in texts.items():
        target = os.path.join(folder, path + (".gz" if compress else ""))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        opener = gzip.open if compress else open
        with opener(target, "wt", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return folder


def start_tags(text: str):
    return [(m.start(), m.group(1)) for m in _START.finditer(text)]


def scan(texts: dict[str, str], tags=("article", "inproceedings")):
    """(file_path, rec_offset, tag, status, xml) for every start tag of ``tags``."""
    out = []
    for path, text in texts.items():
        starts = start_tags(text)
        for i, (pos, tag) in enumerate(starts):
            if tag not in tags:
                continue
            limit = starts[i + 1][0] if i + 1 < len(starts) else len(text)
            end = text.find(f"</{tag}>", pos, limit)
            if end >= 0:
                out.append((path, pos, tag, "ok", text[pos:end + len(tag) + 3]))
            elif i + 1 < len(starts):
                out.append((path, pos, tag, "unclosed", None))
            else:
                out.append((path, pos, tag, "truncated", None))
    return out


def line_field(line: str, tag: str):
    if not line.startswith("<" + tag) or f"</{tag}>" not in line:
        return None
    first, last = line.index(">"), line.rindex(f"</{tag}>")
    return line[first + 1:last] if first < last else None


def authors(xml: str) -> list[str]:
    names = [line_field(line, "author") for line in xml.split("\n")]
    return [n for n in names if n is not None]


def venue(xml: str) -> str:
    found = ""
    for line in xml.split("\n"):
        for tag in ("journal", "booktitle"):
            value = line_field(line, tag)
            if value is not None:
                found = value
    return found
