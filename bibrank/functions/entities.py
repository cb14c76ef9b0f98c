"""Name cleaning: HTML entity decoding, accent stripping, canonical spellings.

Decoding runs on the JVM: the string is cut in front of every ``&``, each
piece that starts with a complete reference (``&name;``, ``&#N;`` or
``&#xH;``) has it replaced, and the pieces are joined again.  One pass only,
so ``&amp;ouml;`` becomes ``&ouml;``.  The named references are the 252 of
HTML 4, taken from Python's standard table; names are case-sensitive and
the ``;`` is required.  Unknown names, a bare ``&`` and numeric references
outside the Unicode range stay as written.

Accent stripping needs Unicode decomposition, which Spark SQL lacks, so it
is a vectorised pandas UDF over Arrow batches: canonical decomposition
(NFD), ``Ł``/``ł`` to ``L``/``l``, and removal of the combining diacritical
marks block U+0300..U+036F.
"""

from __future__ import annotations

import html.entities
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The HTML 4 named character references (252 names), from the standard library.
HTML4_ENTITIES = dict(sorted(html.entities.name2codepoint.items()))



def _entity_map() -> Column:
    return F.create_map(
        *[x for name, cp in HTML4_ENTITIES.items() for x in (F.lit(name), F.lit(chr(cp)))]
    )

_NAMED = r"^&([A-Za-z][A-Za-z0-9]*);"
# Leading zeros are allowed in any number; longer numbers name no character.
_DECIMAL = r"^&#0*([0-9]{1,8});"
_HEX = r"^&#[xX]0*([0-9A-Fa-f]{1,7});"


def _code_point_char(cp: Column) -> Column:
    """The character of a code point, null if it is not a valid scalar value."""
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    as_utf32 = F.unhex(F.lpad(F.conv(cp.cast("string"), 10, 16), 8, "0"))
    return F.when(valid, F.decode(as_utf32, "UTF-32"))


def _decode_piece(piece: Column) -> Column:
    name = F.regexp_extract(piece, _NAMED, 1)
    dec = F.regexp_extract(piece, _DECIMAL, 1)
    hexa = F.regexp_extract(piece, _HEX, 1)
    named_char = F.when(name != "", F.try_element_at(_entity_map(), name))
    dec_char = F.when(dec != "", _code_point_char(dec.cast("long")))
    hex_char = F.when(hexa != "", _code_point_char(F.conv(hexa, 16, 10).cast("long")))
    # Length of the reference that was matched, to cut it off the piece.
    ref_len = F.length(F.regexp_extract(piece, r"^&[^;]*;", 0))
    decoded = F.coalesce(named_char, dec_char, hex_char)
    return F.when(
        decoded.isNotNull(),
        F.concat(decoded, piece.substr(ref_len + 1, F.lit(1 << 30))),
    ).otherwise(piece)


def decode_entities_col(value: Column) -> Column:
    """``value`` with HTML 4 named and numeric character references decoded."""
    pieces = F.split(value, "(?=&)", -1)
    return F.when(
        value.contains("&"), F.array_join(F.transform(pieces, _decode_piece), "")
    ).otherwise(value)


# Ship this module's helpers to Python workers by value, so the UDFs run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STROKE = str.maketrans({"Ł": "L", "ł": "l"})
_COMBINING = re.compile("[\u0300-\u036f]")


def strip_accents_text(text: str) -> str:
    """NFD, Ł/ł to L/l, combining diacritical marks removed."""
    return _COMBINING.sub("", unicodedata.normalize("NFD", text).translate(_STROKE))


def canonical_text(text: str) -> str:
    """Accent-stripped and recomposed (NFC); decoding and spaces are done on the JVM."""
    if text.isascii():
        return text
    return unicodedata.normalize("NFC", strip_accents_text(text))


@F.pandas_udf(StringType())
def strip_accents_col(values: pd.Series) -> pd.Series:
    """Accent-stripped form of each string (see :func:`strip_accents_text`)."""
    return values.map(lambda s: None if s is None else strip_accents_text(s))


@F.pandas_udf(StringType())
def _recomposed_stripped(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else canonical_text(s))


@F.pandas_udf(ArrayType(StringType()))
def _recomposed_stripped_arrays(values: pd.Series) -> pd.Series:
    return values.map(
        lambda names: None if names is None
        else [None if n is None else canonical_text(n) for n in names]
    )


def squeeze_spaces(value: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(value, r"(?U)\s+", " "), r"^ | $", "")


def canonical_name_col(value: Column) -> Column:
    """Canonical spelling: decoded, accents stripped, NFC, spaces squeezed."""
    return squeeze_spaces(_recomposed_stripped(decode_entities_col(value)))


def canonical_names_col(values: Column) -> Column:
    """:func:`canonical_name_col` applied to every element of a string array."""
    decoded = F.transform(values, decode_entities_col)
    return F.transform(_recomposed_stripped_arrays(decoded), squeeze_spaces)
