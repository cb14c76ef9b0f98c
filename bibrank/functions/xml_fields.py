"""Field extraction from record XML, as the ranking reads it.

The ranking reads fields line by line: a line that begins (no indentation)
with ``<author`` and holds ``</author>`` gives one name, the text between
the line's first ``>`` and its last ``</author>``.  The venue is the last
line beginning with ``<journal`` or ``<booktitle`` that holds its own end
tag, else the empty string; neither tag has priority.  Names are exact
strings: not trimmed, decoded or case-folded, and a line lacking its end tag
gives nothing.  ``(?md)`` makes ``^`` match after ``\\n`` only, so CR
characters never start a line and stay outside the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One author name per unindented line; greedy so the last end tag counts.
AUTHOR_LINE = r"(?md)^<author[^>\n]*>(.*)</author>"
# One venue candidate per unindented journal or booktitle line.
VENUE_LINE = r"(?md)^<(journal|booktitle)[^>\n]*>(.*)</\1>"
# An attribute of a record's start tag, in either kind of quotes.
START_TAG_ATTRIBUTE = r"(?s)^<[^>]*?\s{name}\s*=\s*([\"'])(.*?)\1"


def line_authors(xml: str | Column = "xml") -> Column:
    """Author names of a record, in line order, repeats and empty names kept."""
    col = F.col(xml) if isinstance(xml, str) else xml
    return F.regexp_extract_all(col, F.lit(AUTHOR_LINE), 1)


def line_venue(xml: str | Column = "xml") -> Column:
    """The record's venue: its last journal or booktitle line, else ``''``."""
    col = F.col(xml) if isinstance(xml, str) else xml
    candidates = F.regexp_extract_all(col, F.lit(VENUE_LINE), 2)
    return F.coalesce(F.try_element_at(candidates, F.lit(-1)), F.lit(""))


def record_key(xml: str | Column = "xml") -> Column:
    """The start tag's ``key`` attribute, null when it has none."""
    col = F.col(xml) if isinstance(xml, str) else xml
    return start_tag_attribute(col, "key")


def start_tag_attribute(xml: Column, name: str) -> Column:
    """The value of an attribute of the record's start tag, null when it has none."""
    pattern = START_TAG_ATTRIBUTE.replace("{name}", name)
    return F.when(xml.rlike(pattern), F.regexp_extract(xml, pattern, 2))
