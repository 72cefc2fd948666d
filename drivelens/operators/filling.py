"""Linear gap filling by position, in one pass over each chunk of a recording.

A chunk's own gaps are filled where it lies. Gaps that reach its edge wait for the nearest
known values of other chunks, which a small table of one row per chunk carries along.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.ordering import LINE_CHUNK, q
from drivelens.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers needn't have this package

RECORDING = S.RECORDING

#: A chunk's number of lines, and each column's first and last known position and value; NaN where it has none.
EDGES = "struct<n: bigint, first_at: array<double>, first: array<double>, last_at: array<double>, last: array<double>>"

#: Straight lines through the gaps at both edges: slope * (position - at) + value, up to ``until`` the one before the first known value.
CARRIED = ["until", *[f"{side}_{part}" for side in ("lead", "tail") for part in ("slope", "at", "value")]]


def _fill_inside(columns: list[str]):
    """Fill the gaps between known values of a chunk; its last row carries the chunk's edges."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [(S.LINE, "ascending")]))
        edges = np.full((4, len(columns)), np.nan)
        for i, name in enumerate(columns):
            column = rows[name].combine_chunks()
            known = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            if not len(known):
                continue
            values, outside = column.to_numpy(zero_copy_only=False).copy(), np.ones(len(rows), bool)
            inside = np.arange(known[0], known[-1] + 1)
            edges[:, i] = known[0], values[known[0]], known[-1], values[known[-1]]
            if len(known) < len(inside):
                values[inside] = np.interp(inside, known, values[known])
                outside[inside] = False
                rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values, mask=outside))
        edge = {"n": len(rows), **dict(zip(("first_at", "first", "last_at", "last"), edges.tolist()))}
        kind = pa.struct([("n", pa.int64()), *[(name, pa.list_(pa.float64())) for name in ("first_at", "first", "last_at", "last")]])
        last = pa.concat_arrays([pa.nulls(len(rows) - 1, kind), pa.array([edge], kind)])
        return rows.append_column("_at", pa.array(np.arange(len(rows)))).append_column("_edge", last)

    return run


def carried_lines(chunks: pa.Table) -> pa.Table:
    """The chunks of one recording, with edges, to the straight lines through their outer gaps."""
    chunks = chunks.take(pc.sort_indices(chunks, [(LINE_CHUNK, "ascending")]))
    n = chunks["n"].to_numpy()
    starts = (np.cumsum(n) - n)[:, None]
    first_at, first, last_at, last = (np.array(chunks[name].to_pylist(), float) for name in ("first_at", "first", "last_at", "last"))
    known = ~np.isnan(first_at)
    rows = np.arange(len(n))[:, None]
    before = np.vstack([np.full((1, known.shape[1]), -1), np.maximum.accumulate(np.where(known, rows, -1))[:-1]])
    after = np.vstack([np.minimum.accumulate(np.where(known, rows, len(n))[::-1])[::-1][1:], np.full((1, known.shape[1]), len(n))])

    def edge(values: np.ndarray, chunk: np.ndarray, place: bool) -> np.ndarray:
        """The value, or its place counted from the start of the row's own chunk; NaN beyond the recording."""
        found = np.take_along_axis(values + starts * place, np.clip(chunk, 0, len(n) - 1), axis=0) - starts * place
        return np.where((chunk >= 0) & (chunk < len(n)), found, np.nan)

    def line(chunk_0: np.ndarray, chunk_1: np.ndarray) -> tuple[np.ndarray, ...]:
        at_0, value_0 = edge(last_at, chunk_0, True), edge(last, chunk_0, False)
        at_1, value_1 = edge(first_at, chunk_1, True), edge(first, chunk_1, False)
        return np.where(np.isnan(at_1), 0.0, (value_1 - value_0) / (at_1 - at_0)), at_0, value_0

    lead = line(before, np.where(known, rows, after))
    tail = line(np.where(known, rows, before), after)
    columns = [np.where(known, first_at, n[:, None]), *lead, *tail]
    arrays = [pa.array([[None if np.isnan(v) and name.endswith("at") else v for v in row] for row in column.tolist()], pa.list_(pa.float64()))
              for name, column in zip(CARRIED, columns)]
    return pa.table([chunks[RECORDING], chunks[LINE_CHUNK], *arrays], names=[RECORDING, LINE_CHUNK, *CARRIED])


def fill_gaps(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Fill gaps in ``columns`` by the line's position in its recording; other columns stay.

    A gap between two known values gets the straight-line value by position; a trailing gap
    repeats the last known value; a leading gap stays null; known values are kept. ``lines``
    has one row per line with its chunk. The partly filled lines are checkpointed, which is
    the only copy made of them, and Spark removes it once the result is out of use.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    fields = ", ".join(f"{q(name)} {kind}" for name, kind in lines.dtypes)
    inside = lines.groupBy(S.RECORDING, LINE_CHUNK).applyInArrow(_fill_inside(columns), f"{fields}, _at bigint, _edge {EDGES}").checkpoint()
    carried = inside.filter("_edge IS NOT NULL").select(S.RECORDING, LINE_CHUNK, "_edge.*").groupBy(S.RECORDING).applyInArrow(
        carried_lines, f"{S.RECORDING} bigint, {LINE_CHUNK} bigint, " + ", ".join(f"{name} array<double>" for name in CARRIED))
    joined = inside.join(F.broadcast(carried), [S.RECORDING, LINE_CHUNK])

    def filled(i: int, name: str) -> str:
        lead, tail = (f"{side}_slope[{i}] * (_at - {side}_at[{i}]) + {side}_value[{i}]" for side in ("lead", "tail"))
        return f"CASE WHEN {q(name)} IS NOT NULL THEN {q(name)} WHEN _at < until[{i}] THEN {lead} ELSE {tail} END AS {q(name)}"

    place = {name: i for i, name in enumerate(columns)}
    return joined.selectExpr(*[filled(place[name], name) if name in place else q(name) for name in lines.columns])
