"""Numbers out of lines of comma-separated text, for an Arrow batch of lines at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlight.functions.coercion import INT_MAX, INT_MIN, PLAIN_NUMBER

# In a line of these characters alone, a cast to double takes just the plain numbers.
NUMBER_TEXT = r"^[0-9eE+\-., ]*$"


def _doubles(texts: pa.Array, checked: bool) -> np.ndarray:
    """The texts as doubles, NaN where one is not written as a plain number; ``checked`` ones have the characters of numbers."""
    if checked:
        try:
            return pc.if_else(pc.equal(texts, ""), None, texts).cast(pa.float64()).to_numpy(zero_copy_only=False)
        except pa.ArrowInvalid:
            pass  # some text, such as "1-2", is no number
    known = pc.match_substring_regex(texts, PLAIN_NUMBER).to_numpy(zero_copy_only=False)
    found = np.full(len(texts), np.nan)
    found[known] = [float(t) for t in texts.filter(pa.array(known)).to_pylist()]
    return found


def _picker(types: Sequence[str]) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def pick(line: pa.Array, at: pa.Array) -> pa.Array:
        line = pc.fill_null(line, "")
        fields = pc.split_pattern(line, ",")
        start, size = np.asarray(fields.offsets)[:-1], np.asarray(fields.value_lengths())
        texts = pc.utf8_trim(fields.values, " ")
        # the last place stands for fields that a line does not have
        numbers = np.append(_doubles(texts, pc.all(pc.match_substring_regex(line, NUMBER_TEXT)).as_py()), np.nan)
        place = np.asarray(at.flatten()).reshape(len(line), len(types))
        columns = []
        for k, kind in enumerate(types):
            held = (place[:, k] > 0) & (place[:, k] <= size)
            spot = np.where(held, start + place[:, k] - 1, len(texts))
            found = numbers[spot]
            if kind == "int":
                written = texts.take(pa.array(spot, mask=~held))
                whole = pc.fill_null(pc.match_substring_regex(written, "^[+-]?[0-9]+$"), False).to_numpy(zero_copy_only=False)
                whole &= (found >= INT_MIN) & (found <= INT_MAX)
                columns.append(pa.array(np.where(whole, found, 0).astype(np.int32), mask=~whole))
            else:
                columns.append(pa.array(found, from_pandas=True))
        return pa.StructArray.from_arrays(columns, [f"_{k}" for k in range(len(types))])

    return pick


def numbers_at(line: Column, at: Column, types: Sequence[str]) -> Column:
    """``struct<_0, _1, ...>``: the fields of ``line`` at the places ``at`` (from 1) as numbers of ``types``, ``int`` or ``double``.

    A field that is blank, missing or not written as a plain number gives NULL,
    as does place 0.
    """
    schema = ", ".join(f"_{k} {kind}" for k, kind in enumerate(types))
    return F.arrow_udf(_picker(tuple(types)), schema)(line, at)
