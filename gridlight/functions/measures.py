"""Names and layout of the zonal-statistics measures.

Night-light tiles carry one ``_sum`` and one ``_mean`` column per satellite
and year; population tiles one pair per census year.  The column names are
generated from the tables below so that every job agrees on them.
"""

from __future__ import annotations

# DMSP-OLS satellites and the years each one observed, in file order:
# F10 1992, F12 1995, F14 2000-2003, F15 2000-2007, F16 2004-2009, F18 2010-2013.
SATELLITE_YEARS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("F10", (1992,)),
    ("F12", (1995,)),
    ("F14", (2000, 2001, 2002, 2003)),
    ("F15", (2000, 2001, 2002, 2003, 2004, 2005, 2006, 2007)),
    ("F16", (2004, 2005, 2006, 2007, 2008, 2009)),
    ("F18", (2010, 2011, 2012, 2013)),
)

# Census years of the population grids and the two-digit prefix of their columns.
CENSUS_YEARS: tuple[tuple[int, str], ...] = (
    (1990, "90"),
    (1995, "95"),
    (2000, "00"),
    (2005, "05"),
    (2010, "10"),
)

STATS = ("sum", "mean")


def satellite_years() -> list[tuple[str, int]]:
    """All (satellite, year) pairs, in file order."""
    return [(sat, year) for sat, years in SATELLITE_YEARS for year in years]


def light_column(satellite: str, year: int, stat: str) -> str:
    return f"{satellite}{year}_{stat}"


def light_measure_columns() -> list[str]:
    """The 48 night-light measures: for each satellite-year, ``_sum`` then ``_mean``."""
    return [light_column(s, y, st) for s, y in satellite_years() for st in STATS]


def pop_column(prefix: str, stat: str) -> str:
    return f"{prefix}ag_{stat}"


def pop_measure_columns() -> list[str]:
    """The 10 population measures: all ``_sum`` columns, then all ``_mean`` columns."""
    return [pop_column(p, st) for st in STATS for _, p in CENSUS_YEARS]


LIGHT_MEASURES = light_measure_columns()
POP_MEASURES = pop_measure_columns()
