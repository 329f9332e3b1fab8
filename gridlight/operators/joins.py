"""Equi-joins of fragments to the statistics cells they lie in.

Each fragment names one light cell ``(nl_obs, nl_part)`` and one population
cell ``(pop_obs, pop_part)``.  The joins are inner: a NULL or unmatched key
drops the fragment, and a duplicated cell row duplicates it.  The int tile
id of the fragment is compared with the long tile id of the cell by value.

Both sides grow with the data, so nothing is forced to broadcast: Spark
shuffles both on the cell key, and adaptive execution splits a hot cell
into several tasks (skew join) while small inputs still become broadcasts
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cell_condition(fragments: DataFrame, cells: DataFrame, obs: str, part: str):
    return (fragments[obs] == cells["obs"]) & (fragments[part].cast("long") == cells["part"])


def join_population(fragments: DataFrame, pop: DataFrame) -> DataFrame:
    """Fragment columns, then the population cell's ``obs``, measures and ``part``."""
    return fragments.join(pop, _cell_condition(fragments, pop, "pop_obs", "pop_part"), "inner")


def join_nightlight(fragments: DataFrame, light: DataFrame) -> DataFrame:
    """Fragment columns, then the light cell's ``obs``, measures and ``part``."""
    return fragments.join(light, _cell_condition(fragments, light, "nl_obs", "nl_part"), "inner")


def star_join(fragments: DataFrame, pop: DataFrame, light: DataFrame) -> DataFrame:
    """Fragments with both of their cells, every column kept under a name of its own.

    The key columns of the cells are called ``pop_cell_obs``, ``pop_cell_part``,
    ``nl_cell_obs`` and ``nl_cell_part``.
    """
    for cells, kind in ((pop, "pop"), (light, "nl")):
        obs, part = f"{kind}_cell_obs", f"{kind}_cell_part"
        same_cell = (F.col(f"{kind}_obs") == F.col(obs)) & (F.col(f"{kind}_part").cast("long") == F.col(part))
        fragments = fragments.join(cells.withColumnsRenamed({"obs": obs, "part": part}), same_cell, "inner")
    return fragments


# A cell key with at least this many fragment rows is joined on its own.
HOT_KEY_ROWS = 1_000_000
# The most frequent keys that a count looks at.  Any other key holds less than a
# thousandth of the rows, which is no skew.
LISTED_KEYS = 1_000
# Keys that the sketch keeps counters for; more of them make counts sharper.
TRACKED_KEYS = 10_000


def hot_keys(big: DataFrame, key_sets: dict[str, list], hot_rows: int = HOT_KEY_ROWS) -> dict[str, list]:
    """Keys with about ``hot_rows`` rows of ``big`` or more, most frequent first, for several key sets in one pass.

    ``key_sets`` maps a name to a list of integer Columns.  Counts come from a
    mergeable sketch, so no keys are shuffled.  A row with a NULL in its key
    has none.
    """
    sketches = []
    for name, columns in key_sets.items():
        key = F.concat(*[part for c in columns for part in (c.cast("long").cast("string"), F.lit(" "))])
        sketches.append(F.call_function("approx_top_k", key, F.lit(LISTED_KEYS), F.lit(TRACKED_KEYS)).alias(name))
    found = big.agg(*sketches).first()
    return {
        name: [tuple(map(int, key.split())) for key, rows in found[name] or [] if key is not None and rows >= hot_rows]
        for name in key_sets
    }


def skew_aware_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: list[str],
    small_keys: list[str],
    hot: list | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    materialize: bool = False,
) -> DataFrame:
    """Inner equi-join that splits off keys holding very many rows of ``big``.

    ``hot`` lists those keys (as tuples, from ``hot_keys``); when omitted they
    are counted on ``big``.  Rows of hot keys are joined against a broadcast of
    their ``small`` rows, whose size is checked, so a hot key's rows never meet
    in one task.  All other keys take the usual shuffle join.  The result is
    the same multiset as a plain inner join.

    The hot and cold parts both read ``big``.  With ``materialize`` (for a
    ``big`` that is costly to compute and not behind a shuffle) it is first
    checkpointed to the shared checkpoint folder, so it is computed once.
    """
    from gridlight.session import BROADCAST_MAX_ROWS

    spark = big.sparkSession
    types = [small.schema[k].dataType for k in small_keys]
    hot_names = [f"_hot{i}" for i in range(len(big_keys))]

    def on(left: DataFrame, right: DataFrame):
        cond = None
        for bk, sk, t in zip(big_keys, small_keys, types):
            c = left[bk].cast(t) == right[sk]
            cond = c if cond is None else cond & c
        return cond

    if hot is None:
        hot = hot_keys(big, {"k": [F.col(k) for k in big_keys]}, hot_rows)["k"]
    if not hot:
        return big.join(small, on(big, small), "inner")
    hot_df = F.broadcast(
        spark.createDataFrame([tuple(h) for h in hot], ", ".join(f"{n} {t.simpleString()}" for n, t in zip(hot_names, types)))
    )
    big_match = None
    small_match = None
    for bk, sk, n, t in zip(big_keys, small_keys, hot_names, types):
        b = F.col(bk).cast(t) == F.col(n)
        s_ = F.col(sk) == F.col(n)
        big_match = b if big_match is None else big_match & b
        small_match = s_ if small_match is None else small_match & s_
    small_hot = small.join(hot_df, small_match, "left_semi")
    if small_hot.limit(BROADCAST_MAX_ROWS + 1).count() > BROADCAST_MAX_ROWS:
        return big.join(small, on(big, small), "inner")
    if materialize and spark.sparkContext.getCheckpointDir():
        big = big.checkpoint(eager=True)
    big_hot = big.join(hot_df, big_match, "left_semi")
    big_cold = big.join(hot_df, big_match, "left_anti")
    small_hot_b = F.broadcast(small_hot)
    return big_cold.join(small, on(big_cold, small), "inner").unionByName(
        big_hot.join(small_hot_b, on(big_hot, small_hot_b), "inner")
    )
