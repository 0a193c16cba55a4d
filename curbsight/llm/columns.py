"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_of(name: str = "text") -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda inside ``func`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Return a join key that identifies a document even when ids are null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
