"""Column header conventions.

Input headers are normalised to snake case (``Store ID`` -> ``store_id``);
exported headers are title-cased with spaces (``store_id`` -> ``Store Id``).
The round trip is lossy by design: ``Store ID`` comes back as ``Store Id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise_header(header: str) -> str:
    """Lower-case and turn each space into ``_`` (no trimming)."""
    return header.lower().replace(" ", "_")


def display_header(name: str) -> str:
    """Capitalise each word and turn ``_`` into spaces."""
    return name.title().replace("_", " ")


def normalise_headers(names: Iterable[str]) -> list[str]:
    """Normalise a header row; two headers that normalise alike are an error."""
    out = [normalise_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return out


def with_normalised_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*normalise_headers(df.columns))


def with_display_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[display_header(c) for c in df.columns])


def normalised_header_col(header: str | Column) -> Column:
    """Column form used for headers found in files: trimmed, lower case, ``_`` for spaces."""
    c = F.col(header) if isinstance(header, str) else header
    return F.replace(F.lower(F.trim(c)), F.lit(" "), F.lit("_"))


def display_header_col(name: str | Column) -> Column:
    """Column form of :func:`display_header` (``initcap`` after ``_`` to space)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.initcap(F.replace(c, F.lit("_"), F.lit(" ")))
