"""Per-recording cleaning: skip start lines, coerce, fill gaps, blank empty/constant channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.filling import fill_gaps
from drivelens.operators.lines import distinct_lines, parse_numeric
from drivelens.operators.ordering import LINE_CHUNK, LINES_PER_CHUNK, q

SKIPPED_START_LINES = 2


def without_start_lines(samples: DataFrame, skip: int = SKIPPED_START_LINES) -> DataFrame:
    """Delivered lines above the ``skip`` lowest line numbers of their recording.

    The numbers are found from the two key columns alone, and handed to the lines where they
    lie: a join by recording would bring a whole recording into one task.
    """
    keys = samples.select(S.RECORDING, S.LINE)
    for number in range(skip):
        lowest = keys.groupBy(S.RECORDING).agg(F.min(S.LINE).alias("_lowest"))
        rest = keys if number < skip - 1 else samples
        keys = rest.join(F.broadcast(lowest), S.RECORDING).filter(F.col(S.LINE) > F.col("_lowest")).select(rest.columns)
    return keys if skip else samples


def body_lines(samples: DataFrame, columns: list[str] | None = None, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Distinct parsed lines of each recording without its start lines.

    Cells are parsed where they are read: numbers take less room than text in the shuffle
    and in the tasks after it, and copies of a line are dropped without sorting.
    """
    columns = S.NUMERIC_COLUMNS if columns is None else columns
    return distinct_lines(parse_numeric(without_start_lines(samples), columns), columns, lines_per_chunk)


def channel_status(filled: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Wide per-recording status: rows, and per channel its value count and constancy.

    A channel is dropped in a recording when it has no value there, or when it has no
    gap and every value equals the first one (equivalently min = max with no null).
    """
    columns = S.NUMERIC_COLUMNS if columns is None else columns
    aggs = [F.count(F.lit(1)).alias("_n_rows")]
    for i, c in enumerate(columns):
        aggs += [F.expr(f"count({q(c)}) AS _n_{i}"), F.expr(f"min({q(c)}) AS _min_{i}"),
                 F.expr(f"max({q(c)}) AS _max_{i}")]
    status = filled.groupBy(S.RECORDING).agg(*aggs)
    out = [q(S.RECORDING), "_n_rows"]
    for i, c in enumerate(columns):
        all_null = f"(_n_{i} = 0)"
        constant = f"(_n_{i} > 0 AND _n_{i} = _n_rows AND _min_{i} = _max_{i})"
        out += [f"_n_{i}", f"{all_null} AS _all_null_{i}", f"{constant} AS _constant_{i}",
                f"(NOT {all_null} AND NOT {constant}) AS _kept_{i}"]
    return status.selectExpr(*out)


def channel_keep_long(status: DataFrame, recording_ids: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Long keep table (recording_id, channel, n_values, all_null, constant, kept).

    ``recording_ids`` lists every recording to report; one without lines left has
    all_null true for every channel.
    """
    columns = S.NUMERIC_COLUMNS if columns is None else columns
    full = recording_ids.join(status, S.RECORDING, "left")
    entries = F.array(*[
        F.struct(F.lit(c).alias("channel"),
                 F.coalesce(F.col(f"_n_{i}"), F.lit(0)).cast("long").alias("n_values"),
                 F.coalesce(F.col(f"_all_null_{i}"), F.lit(True)).alias("all_null"),
                 F.coalesce(F.col(f"_constant_{i}"), F.lit(False)).alias("constant"),
                 F.coalesce(F.col(f"_kept_{i}"), F.lit(False)).alias("kept"))
        for i, c in enumerate(columns)])
    return full.select(S.RECORDING, F.inline(entries))


def prepare_recordings(samples: DataFrame, recordings: DataFrame,
                       lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Clean every recording at once (all recordings go through one plan).

    Distinct lines, the two lowest line numbers skipped, every channel parsed and
    gap-filled by position (timestamp too), and channels that are empty or constant in a
    recording set to null there. Keeps the line chunk key for later line-ordered steps.
    """
    columns = S.NUMERIC_COLUMNS
    filled = fill_gaps(body_lines(samples, columns, lines_per_chunk), columns)
    status = channel_status(filled, columns)
    kept = filled.join(F.broadcast(status.select(S.RECORDING, *[f"_kept_{i}" for i in range(len(columns))])), S.RECORDING)
    blanked = kept.withColumns({c: F.expr(f"CASE WHEN _kept_{i} THEN {q(c)} END") for i, c in enumerate(columns)})
    labelled = blanked.join(F.broadcast(recordings.select(S.RECORDING, "driver_id")), S.RECORDING, "left")
    return labelled.select(S.RECORDING, S.LINE, "driver_id", *columns, LINE_CHUNK)


def zero_fill_and_merge_wheels(df: DataFrame) -> DataFrame:
    """Joint-table form: nulls become 0, then the four wheel speeds are averaged.

    After the fill an absent wheel counts as 0 in the average, as in the joint sample
    table; the wheel speeds and the redundant channels are dropped.
    """
    zero = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in S.NUMERIC_COLUMNS if c in df.columns}
    filled = df.withColumns(zero)
    wheel_sum = sum((F.col(c) for c in S.WHEEL_SPEEDS[1:]), F.col(S.WHEEL_SPEEDS[0]))
    merged = filled.withColumn(S.WHEEL_AVERAGE, wheel_sum / F.lit(len(S.WHEEL_SPEEDS)))
    return merged.drop(*S.WHEEL_SPEEDS, *S.REDUNDANT_CHANNELS)


def wheel_speed_mean(columns: list[str] | None = None):
    """Mean of the wheel speeds that have a value on the line; null when none has."""
    columns = S.WHEEL_SPEEDS if columns is None else columns
    total = F.lit(0.0)
    count = F.lit(0)
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
        count = count + F.col(c).isNotNull().cast("int")
    return F.when(count > 0, total / count)
