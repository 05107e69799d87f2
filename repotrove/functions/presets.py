"""The preset searches and the search order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Preset:
    language: str  # the language the preset matches, compared without regard to case
    query_string: str  # the search text recorded in staging


# The three preset searches, by project label (case-sensitive): the language each matches
# and the search text staging records for it.
PRESETS = {
    "python": Preset("python", "language:python,sort:stars-desc:archived=False"),
    "jupyter": Preset("Jupyter Notebook", 'language:"Jupyter Notebook",sort:stars-desc:archived=False'),
    "java": Preset("Java", "language:Java,sort:stars-desc:archived=False"),
}


class UnknownPreset(ValueError):
    """Raised for a search with no condition whose project has no preset."""


def preset_for(project: str) -> Preset:
    try:
        return PRESETS[project]
    except KeyError:
        raise UnknownPreset(
            f"project {project!r} has no preset search; give a condition (presets: {', '.join(PRESETS)})"
        ) from None


def preset_condition(preset: Preset) -> Column:
    """Unarchived repositories in the preset's language, compared without case or trimming."""
    return (F.lower(F.col("language")) == preset.language.lower()) & (F.col("archived") == F.lit(False))


# Search order: most stars first, then owner, name and URL by code point.  repo_id and
# crawled_at only separate rows that agree on all of those, so the order is total.
SEARCH_ORDER = [
    ("stars", False),
    ("owner_login", True),
    ("name", True),
    ("ssh_url", True),
    ("repo_id", True),
    ("crawled_at", True),
]


def sort_columns(order: list[tuple[str, bool]], reverse: bool = False, present: list[str] | None = None) -> list[Column]:
    """Sort expressions for ``order``; NULLs sort as the smallest value in both directions.

    ``present`` drops tie-breaking columns a frame does not carry.
    """
    cols = []
    for name, ascending in order:
        if present is not None and name not in present:
            continue
        up = ascending != reverse
        cols.append(F.col(name).asc_nulls_first() if up else F.col(name).desc_nulls_last())
    return cols
