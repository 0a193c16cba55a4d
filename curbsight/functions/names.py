"""Build address strings and normalize addresses and street names into match keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUSE_NUMBER = r"^[0-9]+ "


@dataclass(frozen=True)
class NormalizationRules:
    """City-specific address normalization rules, as Java regular expressions.

    ``unit`` and ``compass`` are stripped before matching. Ambiguous suffixes that match ``doubtful`` are only
    flagged, because ``ROUTE 66`` and ``AVENUE B`` are street names rather than units.
    """

    unit: str = r"\s+((UNIT|APT|STE)\s+|#)\w+\z"
    compass: str = r"^(NE|NW|SE|SW|N|S|E|W)\s+"
    doubtful: str = r"\s([0-9]+|[ABC])\z"

    def strip_unit(self, address: Column | str) -> Column:
        """Remove the unit suffix: ``12 ELM ST UNIT A`` becomes ``12 ELM ST``."""
        return _remove_first_match(address, self.unit)

    def strip_compass(self, name: Column | str) -> Column:
        """Remove the directional prefix: ``E ELM ST`` becomes ``ELM ST``."""
        return _remove_first_match(name, self.compass)

    def match_name(self, address: Column | str) -> Column:
        """``12 E ELM ST UNIT A`` becomes ``ELM ST``."""
        return self.strip_compass(street_key(self.strip_unit(address)))

    def is_doubtful(self, address: Column | str) -> Column:
        """Test whether the address ends in an ambiguous suffix that could be an unlabelled unit."""
        return F.regexp_like(address, F.lit(self.doubtful))


def build_address(
    number: Column | str, name: Column | str, suffix: Column | str
) -> Column:
    """Concatenate the three fields with single spaces. Nulls become empty strings and keep their separator."""
    fields = [
        F.col(field) if isinstance(field, str) else field
        for field in (number, name, suffix)
    ]
    return F.concat_ws(
        " ", *(F.coalesce(field.cast("string"), F.lit("")) for field in fields)
    )


def has_zero_house_number(address: Column | str) -> Column:
    """Test whether the house number is 0, which sources use as a placeholder for lots without an address."""
    return F.startswith(address, F.lit("0 "))


def street_key(address: Column | str) -> Column:
    """Return the address without its house number."""
    return F.regexp_replace(address, HOUSE_NUMBER, "")


def trigrams(text: str) -> Column:
    """Return the sorted, distinct character trigrams of the text's lower-cased, space-padded ASCII words."""
    return F.expr(
        f"""sort_array(array_distinct(flatten(transform(
        regexp_extract_all({text}, '[A-Za-z0-9]+', 0),
        word -> regexp_extract_all(concat('  ', lower(word), ' '), '(?=(...)).', 1)))))"""
    )


def _remove_first_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, rf"(?:{pattern})(?<rest>(?s:.*))", "${rest}")
