"""Building blocks for reference SQL (DuckDB dialect) that restates what a job returns.

Each job module keeps its reference query as a top-level constant next to the job; the
tests run it with DuckDB over the same tables and compare. The fragments below spell
out the shared steps -- distinct lines, cell parsing, positional gap filling, time
windows -- row by row, with no chunking, as the plain definition the jobs must match.
"""

from __future__ import annotations

from drivelens import schema as S
from drivelens.functions.parsing import DECIMAL_PATTERN


def qi(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def parse(col: str) -> str:
    """Cell parsing: a trimmed plain decimal number, otherwise NULL."""
    return (f"(CASE WHEN regexp_matches(trim({qi(col)}), '{DECIMAL_PATTERN}') "
            f"THEN CAST(trim({qi(col)}) AS DOUBLE) END)")


def bad_number(col: str) -> str:
    return f"({qi(col)} IS NOT NULL AND {qi(col)} <> '-' AND {parse(col)} IS NULL)"


def unpack(col: str, size: int) -> list[str]:
    """Components of a packed vector; all NULL unless exactly ``size`` parseable parts."""
    parts = f"string_split({qi(col)}, ',')"
    comps = [f"(CASE WHEN regexp_matches(trim({parts}[{i + 1}]), '{DECIMAL_PATTERN}') "
             f"THEN CAST(trim({parts}[{i + 1}]) AS DOUBLE) END)" for i in range(size)]
    ok = " AND ".join([f"len({parts}) = {size}"] + [f"{c} IS NOT NULL" for c in comps])
    return [f"(CASE WHEN {ok} THEN {c} END)" for c in comps]


def header_names() -> str:
    return ("string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) "
            "ELSE header END, ',')")


DISTINCT_LINES = "lines AS (SELECT DISTINCT ON (recording_id, line_no) * FROM samples)"


def parsed_body(columns: list[str], skip: int = 2, name: str = "body") -> str:
    """Distinct lines without the ``skip`` lowest line numbers, parsed, with pos."""
    cols = ", ".join(f"{parse(c)} AS {qi(c)}" for c in columns)
    return (f"{name} AS (SELECT * FROM (SELECT recording_id, line_no, {cols}, "
            f"row_number() OVER (PARTITION BY recording_id ORDER BY line_no) - 1 AS pos FROM lines) "
            f"WHERE pos >= {skip})")


def filled(columns: list[str], fill: list[str], source: str = "body", name: str = "filled") -> str:
    """Positional linear gap filling of ``fill`` (other columns pass through)."""
    helpers = []
    for i, c in enumerate(fill):
        helpers += [f"max(CASE WHEN {qi(c)} IS NOT NULL THEN pos END) OVER up AS pp{i}",
                    f"last_value({qi(c)} IGNORE NULLS) OVER up AS pv{i}",
                    f"min(CASE WHEN {qi(c)} IS NOT NULL THEN pos END) OVER down AS np{i}",
                    f"first_value({qi(c)} IGNORE NULLS) OVER down AS nv{i}"]
    out = []
    for c in columns:
        if c in fill:
            i = fill.index(c)
            out.append(f"CASE WHEN {qi(c)} IS NOT NULL THEN {qi(c)} "
                       f"WHEN pp{i} IS NOT NULL AND np{i} IS NOT NULL "
                       f"THEN (nv{i} - pv{i}) / (np{i} - pp{i}) * (pos - pp{i}) + pv{i} "
                       f"WHEN pp{i} IS NOT NULL THEN pv{i} END AS {qi(c)}")
        else:
            out.append(qi(c))
    return (f"{name} AS (SELECT recording_id, line_no, pos, {', '.join(out)} FROM (SELECT *, {', '.join(helpers)} "
            f"FROM {source} WINDOW up AS (PARTITION BY recording_id ORDER BY pos ROWS BETWEEN UNBOUNDED "
            f"PRECEDING AND CURRENT ROW), down AS (PARTITION BY recording_id ORDER BY pos ROWS BETWEEN CURRENT "
            f"ROW AND UNBOUNDED FOLLOWING)))")


def keep_status(columns: list[str], source: str = "filled", name: str = "status") -> str:
    aggs = ["count(*) AS n_rows"]
    for i, c in enumerate(columns):
        aggs += [f"count({qi(c)}) AS n{i}", f"min({qi(c)}) AS mn{i}", f"max({qi(c)}) AS mx{i}"]
    return f"{name} AS (SELECT recording_id, {', '.join(aggs)} FROM {source} GROUP BY recording_id)"


def kept(i: int) -> str:
    return f"(n{i} > 0 AND NOT (n{i} = n_rows AND mn{i} = mx{i}))"


PREPARED_CTES = ", ".join([
    DISTINCT_LINES,
    parsed_body(S.NUMERIC_COLUMNS),
    filled(S.NUMERIC_COLUMNS, S.NUMERIC_COLUMNS),
    keep_status(S.NUMERIC_COLUMNS),
    "prepared AS (SELECT f.recording_id, f.line_no, r.driver_id, "
    + ", ".join(f"CASE WHEN {kept(i)} THEN f.{qi(c)} END AS {qi(c)}" for i, c in enumerate(S.NUMERIC_COLUMNS))
    + " FROM filled f JOIN status s USING (recording_id) LEFT JOIN recordings r USING (recording_id))",
])


def windowed_ctes(size: int = S.ENSEMBLE_WINDOW, labelled_only: bool = False) -> str:
    """CTEs prepared, windowed (rank, window_id) and joint (zero-filled, wheels merged)."""
    where = "WHERE driver_id IS NOT NULL" if labelled_only else ""
    zero = ", ".join(f"coalesce({qi(c)}, 0.0) AS {qi(c)}" for c in S.NUMERIC_COLUMNS if c not in S.WHEEL_SPEEDS)
    wheels = " + ".join(f"coalesce({qi(c)}, 0.0)" for c in S.WHEEL_SPEEDS)
    return ", ".join([
        PREPARED_CTES,
        f"windowed AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY timestamp ASC NULLS LAST, "
        f"line_no) - 1 AS rank FROM prepared {where})",
        f"joint AS (SELECT recording_id, driver_id, line_no, rank, rank // {size} AS window_id, {zero}, "
        f"({wheels}) / 4.0 AS {S.WHEEL_AVERAGE} FROM windowed)",
    ])


def stats_select(channels: list[str]) -> str:
    return ", ".join(f"avg({qi(c)}) AS {qi(c + '_mean')}, min({qi(c)}) AS {qi(c + '_min')}, "
                     f"max({qi(c)}) AS {qi(c + '_max')}, stddev_samp({qi(c)}) AS {qi(c + '_std')}"
                     for c in channels)


def long_stats(source: str, keys: str, channels: list[str]) -> str:
    """Union of per-channel statistics rows (keys, channel, driver_id, n_rows, mean, min, max, std)."""
    parts = [f"SELECT {keys}, '{c}' AS channel, driver_id, count(*) AS n_rows, avg({qi(c)}) AS mean, "
             f"min({qi(c)}) AS min, max({qi(c)}) AS max, stddev_samp({qi(c)}) AS std FROM {source} "
             f"GROUP BY {keys}, driver_id" for c in channels]
    return " UNION ALL ".join(parts)
