"""Area-weighted light-to-population ratios.

A fragment is the overlap of one night-light cell and one population cell.
Its ratio scales the cell's light by the fragment's share of the light cell
and the cell's population by its share of the population cell.

Two formulas are offered:

* ``as_written`` - ``((((light*area)/nl_area)/pop)*area)/pop_area``, evaluated
  left to right, the default, kept so results stay comparable; it equals the
  apportioned ratio times ``(area/pop_area)**2``.
* ``apportioned`` - ``(light*area/nl_area) / (pop*area/pop_area)``: light per
  person within the fragment.

Both use IEEE division (see ``numeric.ieee_divide``), and any NULL input
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlight.functions.numeric import ieee_divide

# The seven ratios of the job: (output column, light measure, population measure).
# Light of a satellite-year is paired with the census year nearest to it.
RATIO_SPECS: tuple[tuple[str, str, str], ...] = (
    ("gini90_F10", "F101992_sum", "90ag_sum"),
    ("gini95_F12", "F121995_sum", "95ag_sum"),
    ("gini00_F14", "F142000_sum", "00ag_sum"),
    ("gini00_F15", "F152000_sum", "00ag_sum"),
    ("gini05_F15", "F152005_sum", "05ag_sum"),
    ("gini05_F16", "F162005_sum", "05ag_sum"),
    ("gini10_F18", "F182010_sum", "10ag_sum"),
)

RATIO_COLUMNS = tuple(name for name, _, _ in RATIO_SPECS)
FORMULAS = ("as_written", "apportioned")


def light_share(light: Column, area: Column, nl_area: Column) -> Column:
    """Light apportioned to the fragment: ``light*area/nl_area``."""
    return ieee_divide(light.cast("double") * area.cast("double"), nl_area)


def people(pop: Column, area: Column, pop_area: Column) -> Column:
    """Population apportioned to the fragment: ``pop*area/pop_area``."""
    return ieee_divide(pop.cast("double") * area.cast("double"), pop_area)


def area_weighted_ratio(
    area: Column,
    light: Column,
    nl_area: Column,
    pop: Column,
    pop_area: Column,
    formula: str = "as_written",
) -> Column:
    """The ratio of one fragment, as a native Column expression."""
    area, light, nl_area, pop, pop_area = (
        c.cast("double") for c in (area, light, nl_area, pop, pop_area)
    )
    if formula == "as_written":
        step = ieee_divide(light * area, nl_area)
        step = ieee_divide(step, pop)
        return ieee_divide(step * area, pop_area)
    if formula == "apportioned":
        return ieee_divide(light_share(light, area, nl_area), people(pop, area, pop_area))
    raise ValueError(f"unknown formula {formula!r}; expected one of {FORMULAS}")


def add_ratios(
    df: DataFrame,
    specs=RATIO_SPECS,
    formula: str = "as_written",
    area: str = "int_area",
    nl_area: str = "nl_area",
    pop_area: str = "pop_area",
) -> DataFrame:
    """Add one ratio column per ``(output, light, pop)`` spec in one projection."""
    return df.withColumns(
        {
            out: area_weighted_ratio(
                F.col(area), F.col(f"`{light}`"), F.col(nl_area),
                F.col(f"`{pop}`"), F.col(pop_area), formula,
            )
            for out, light, pop in specs
        }
    )
