"""Text normalisation shared by the answer reports.

Spark has no Unicode normalisation expression, so NFC runs as an Arrow-batched
UDF (Python's ``unicodedata``, skipping strings already in NFC); everything
else (case folding, white-space collapsing, trimming) stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.functions.columns import bound


@F.arrow_udf(T.StringType())
def nfc(text: pa.Array) -> pa.Array:
    """Unicode NFC form of every string in the batch; nulls stay null."""
    return pa.array(
        [
            s if s is None or unicodedata.is_normalized("NFC", s) else unicodedata.normalize("NFC", s)
            for s in text.to_pylist()
        ],
        type=pa.string(),
    )


# Any run of Unicode white space, including the no-break spaces.
_WHITE_SPACE_RUN = r"(?U)[\s\u00A0\u2007\u202F]+"


def collapse_white_space(text: Column) -> Column:
    """Each run of white space becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE_RUN, " "))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break spaces too)."""
    return F.regexp_replace(text, r"^(?U)[\s\u00A0\u2007\u202F]+|(?U)[\s\u00A0\u2007\u202F]+$", "")


def normal_text(text: Column) -> Column:
    """NFC, lower case, single spaces, trimmed; empty results become null.

    This is the comparison form used to recognise repeated (campaign) answers:
    case, spacing and Unicode composition do not matter.
    """
    return bound(collapse_white_space(F.lower(nfc(text))), lambda folded: F.when(folded != "", folded))


def label(value: Column, unknown: str = "unknown") -> Column:
    """Trimmed lower-case category label; null or empty becomes ``unknown``."""
    cleaned = F.lower(F.trim(value))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(unknown)).otherwise(cleaned)


def email_key(email: Column) -> Column:
    """Address used to recognise one person: trimmed, lower case; empty is null."""
    cleaned = F.lower(F.trim(email))
    return F.when(cleaned != "", cleaned)


def is_blank(text: Column) -> Column:
    """True for null text or text of only white space."""
    return text.isNull() | (collapse_white_space(text) == "")


def english_text(translated: Column, original: Column) -> Column:
    """The English version of an answer: the translation unless it is blank."""
    return F.when(~is_blank(translated), translated).otherwise(original)
