"""Territorial codes: from API unit ids, from register parts, and what they say.

A code has seven characters: province (2), county (2), municipality (2) and
municipality kind (1), leading zeros included, such as ``0208021``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Municipality type of each kind digit, used for trends and roll-ups.
MUNICIPALITY_TYPES = {"1": "urban", "2": "rural", "3": "urban-rural"}
# Names of all five kind digits of the register, for reports.
KIND_LABELS = {"1": "urban", "2": "rural", "3": "urban-rural", "4": "town", "5": "rural area"}
# Kinds that are whole municipalities; 4 and 5 are parts of an urban-rural one.
WHOLE_KINDS = ("1", "2", "3")


def code_from_unit_id(unit_id: Column) -> Column:
    """Characters 3-4 and 8-12 of the unit id; shorter ids give shorter codes."""
    return F.concat(F.substring(unit_id, 3, 2), F.substring(unit_id, 8, 5))


def unit_id_well_formed(unit_id: Column) -> Column:
    return F.coalesce(unit_id.rlike("^[0-9]{12}$"), F.lit(False))


# Numbers as the register writes them; casts alone would also take 2d or 0x1p3.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(part: Column) -> Column:
    text = F.trim(part)
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def part_is_finite(part: Column) -> Column:
    """True when the text is present and reads as a finite number (not NaN, not infinite)."""
    x = _number(part)
    return F.coalesce(
        (F.trim(part) != "") & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
        F.lit(False),
    )


def _optional_part(part: Column, name: str) -> Column:
    """County or municipality part: NULL, empty or NaN count 0; other junk raises."""
    x = _number(part)
    missing = part.isNull() | part.isin("", "NaN")
    return (
        F.when(missing, F.lit(0))
        .when(x.isNull(), F.raise_error(F.concat(F.lit(f"register {name} is not a number: "), part)))
        .otherwise(x.cast("int"))
    )


def code_from_parts(woj: Column, pow_: Column, gmi: Column, rodz: Column) -> Column:
    """Code from register parts read as numbers, truncated and zero-padded (2, 2, 2, 1).

    Meant for rows that pass ``register_row_usable``; wider parts are not cut.
    """
    return F.format_string(
        "%02d%02d%02d%d",
        _number(woj).cast("int"),
        _optional_part(pow_, "pow"),
        _optional_part(gmi, "gmi"),
        _number(rodz).cast("int"),
    )


def register_row_usable(woj: Column, rodz: Column) -> Column:
    """A register row gives a municipality code only with a numeric province and kind."""
    return part_is_finite(woj) & part_is_finite(rodz)


def province(code: Column) -> Column:
    return F.substring(code, 1, 2)


def kind(code: Column) -> Column:
    return F.substring(code, 7, 1)


def label_of(key: Column, labels: Mapping[str, str], default: str | None = None) -> Column:
    """Map a text key through a small fixed table of labels."""
    expr = None
    for k, v in labels.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def municipality_type(code: Column, labels: Mapping[str, str] = MUNICIPALITY_TYPES) -> Column:
    """'urban', 'rural' or 'urban-rural' from the kind digit; 'other' for the rest."""
    return label_of(kind(code), labels, "other")


def is_whole_municipality(code: Column) -> Column:
    return F.coalesce(kind(code).isin(*WHOLE_KINDS), F.lit(False))
