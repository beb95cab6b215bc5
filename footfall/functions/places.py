"""Extract terminal areas from access-point tags and gates from flight records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, element_at, get, split, substring

from footfall.functions.columns import ColumnOrName, as_column

GATE_STRATEGIES = ("whole", "second", "last")


def extract_area(ap_tag: ColumnOrName) -> Column:
    """Return an access point's terminal area: the first two characters of its tag."""
    return substring(ap_tag, 1, 2)


def split_gates(gate_id: ColumnOrName) -> Column:
    """Split a flight's gate history into an array, oldest first. Whitespace and empty elements are preserved."""
    return split(gate_id, ",")


def resolve_gate(gate_id: ColumnOrName, strategy: str) -> Column:
    """Select the ``second`` or ``last`` gate from a gate history, or return the ``whole`` string unchanged."""
    if strategy == "whole":
        return as_column(gate_id)
    if strategy == "second":
        return coalesce(get(split_gates(gate_id), 1), gate_id)
    if strategy == "last":
        return element_at(split_gates(gate_id), -1)
    raise ValueError(
        f"unknown gate pick {strategy!r}; choose from {', '.join(GATE_STRATEGIES)}"
    )
