"""Victim descent codes and their labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim descent codes of the extracts and their published labels.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}


def descent_label(c: Column | str, labels: dict[str, str] = DESCENT_LABELS) -> Column:
    """Label of a descent code, matched exactly; any other code gives NULL.

    The mapping is a literal map, so the lookup is a codegen'd hash probe
    and needs no join.
    """
    c = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[F.lit(v) for v in chain.from_iterable(labels.items())])
    return F.try_element_at(mapping, c)
