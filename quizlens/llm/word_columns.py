"""Words of a text as column expressions, for plans that stay on the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII that is neither a digit nor a-z ends a word; the rest of Unicode does not.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_array(lowered: Column) -> Column:
    """The words of a lower-cased text, in order."""
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def row_key() -> Column:
    """Identifies a document by doc_id and text, so that repeated rows share their findings."""
    return F.xxhash64("doc_id", "text")
