"""Earliest-deadline-first (EDF) scheduling of Pfair blocks, parallelized over frames of slots.

A source with `share` of every `period` slots releases block j in slot floor(j * period / share),
due before slot ceil((j + 1) * period / share). Each slot is assigned to the pending block with the
earliest deadline.

A frame depends only on the backlog at its start, which can be derived without scheduling earlier
frames. No slot is idle, so the queue length always equals the number of releases minus the elapsed
slots. Blocks due after the frame's start, at most one per source, have the lowest priority and are
dequeued earlier only if the queue became too short to hold them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lead,
    least,
    lit,
    rank,
    row_number,
)

from lanternway.functions.sql import with_sql_columns
from lanternway.operators.parallelism import repartition_evenly, get_shuffle_partitions
from lanternway.operators.reuse import materialize

# Cap on release and deadline slots, which would otherwise overflow for near-zero source weights.
MAX_SLOT = 2**62
_FRAMES_PER_ROW = 2**12


def release_slot_sql(block: str, period: int) -> str:
    """Return SQL for a block's earliest eligible slot, based on its source's `share` column."""
    return _slot_sql(_decimal_product_sql(block, period))


def deadline_slot_sql(block: str, period: int) -> str:
    """Return SQL for a block's exclusive deadline slot, based on its source's `share` column."""
    return _slot_sql(f"{_decimal_product_sql(f'{block} + 1', period)} + share - 1")


def build_schedule(
    shares_df: DataFrame, n_sources: int, period: int, n_slots: int, frame_size: int
) -> DataFrame:
    """Assign a `source` and `block` to each `slot` below `n_slots`, breaking ties by source.

    `shares_df` has `n_sources` rows of `(source, share)`, with integer shares that sum to `period`.
    `frame_size` is raised to at least `n_sources`, so a frame has fewer than twice as many blocks
    as slots.
    """
    frame_size = max(frame_size, n_sources)
    n_frames = -(-n_slots // frame_size)
    arrivals_df = materialize(
        _build_job_arrivals(shares_df, period, n_frames, frame_size)
    )
    new_jobs_df = arrivals_df.selectExpr(
        "frame", "job", f"int(release % {frame_size}) AS ready"
    )
    backlog_df = with_sql_columns(
        _build_frame_backlog(arrivals_df, n_sources, n_frames, frame_size), ready="0"
    )
    assigned_df = _assign_slots_by_priority(
        new_jobs_df.unionByName(backlog_df), asc("job"), frame_size + n_sources
    )
    assigned_df = assigned_df.filter(col("turn") < frame_size)
    schedule_df = assigned_df.selectExpr(
        "job.source", "job.block", f"frame * {frame_size} + turn AS slot"
    )
    return schedule_df.filter(col("slot") < n_slots)


def _decimal_product_sql(count: str, factor: str | int) -> str:
    return f"CAST({count} AS DECIMAL(19)) * CAST({factor} AS DECIMAL(16))"


def _slot_sql(numerator: str) -> str:
    return f"(least({numerator}, {_decimal_product_sql(str(MAX_SLOT), 'share')}) DIV share)"


def _repartition_by_frame(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), "frame")


def _build_job_arrivals(
    shares_df: DataFrame, period: int, n_frames: int, frame_size: int
) -> DataFrame:
    """Return each frame's new `(deadline, source, block)` jobs, with a global `arrival` index.

    `found` is the queue length when the job arrives, and `room` is the minimum queue length over
    the rest of the frame.
    """

    def released_before_sql(frame: str, share: str) -> str:
        return f"(({_decimal_product_sql(f'({frame}) * {frame_size}', share)} + {period - 1}) DIV {period})"

    frame_window = Window.partitionBy("frame")
    last_frame = max(n_frames - 1, 0)
    frame_ranges_df = with_sql_columns(
        shares_df, first=f"explode(sequence(0L, {last_frame}L, {_FRAMES_PER_ROW}L))"
    )
    explode_frames_sql = f"explode(sequence(first, least(first + {_FRAMES_PER_ROW - 1}, {last_frame}L))) AS frame"
    source_frames_df = repartition_evenly(
        frame_ranges_df, "source", "first"
    ).selectExpr("source", "share", explode_frames_sql)
    block_ranges_df = with_sql_columns(
        _repartition_by_frame(source_frames_df),
        low=released_before_sql("frame", "share"),
        high=f"{released_before_sql('frame + 1', 'share')} - 1",
    ).withColumn("earlier", F.sum("low").over(frame_window))
    jobs_df = with_sql_columns(
        block_ranges_df.filter("low <= high"), block="explode(sequence(low, high))"
    ).selectExpr(
        "frame",
        "earlier",
        f"{release_slot_sql('block', period)} AS release",
        f"struct({deadline_slot_sql('block', period)} AS deadline, source, block) AS job",
    )

    reverse_window = frame_window.orderBy(desc("release"), desc("job"))
    ranked_df = jobs_df.withColumns(
        {
            "released": col("earlier") + F.count("*").over(frame_window),
            "back": rank().over(reverse_window),
        }
    )
    queued_df = with_sql_columns(
        with_sql_columns(ranked_df, arrival="released - back"),
        found="arrival - release",
    )
    min_later_length = F.min("found").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_queue_length = least(
        min_later_length, expr(f"released - (frame + 1) * {frame_size}")
    )
    return queued_df.withColumn("room", min_queue_length).selectExpr(
        "frame",
        "job",
        "release",
        "arrival",
        "arrival = earlier AS is_first",
        "found",
        "room",
    )


def _build_frame_backlog(
    arrivals_df: DataFrame, n_sources: int, n_frames: int, frame_size: int
) -> DataFrame:
    """Return a `(frame, job)` row for every job that is pending at the start of a frame."""
    frame_minima_df = arrivals_df.filter("is_first").selectExpr(
        "frame AS passed", "least(found, room) AS low"
    )
    last_passed_sql = f"least((job.deadline - 1) DIV {frame_size}, {n_frames - 1}) - 1"
    spanning_jobs_df = with_sql_columns(
        arrivals_df.filter(f"frame <= {last_passed_sql}"),
        passed=f"explode(sequence(frame, {last_passed_sql}))",
    )
    since_arrival_window = Window.partitionBy("arrival").orderBy("passed")
    min_queue_length = F.min(expr("int(IF(passed = frame, room, low))")).over(
        since_arrival_window
    )
    candidates_df = spanning_jobs_df.join(frame_minima_df, "passed").withColumn(
        "room", min_queue_length
    )
    # Negative `turn` values represent queue positions, which go to the lowest-priority jobs.
    requests_df = candidates_df.selectExpr(
        "passed + 1 AS frame", "job", "-room AS ready"
    )
    return (
        _assign_slots_by_priority(requests_df, desc("job"), n_sources)
        .filter("turn < 0")
        .select("frame", "job")
    )


def _assign_slots_by_priority(
    jobs_df: DataFrame, priority_order: Column, max_jobs: int
) -> DataFrame:
    """Assign each slot (`turn`) in a frame to the first `ready` job in `priority_order`.

    The set of slots used by the highest-priority jobs depends neither on their relative order nor
    on the other jobs. Jobs and slots are therefore bisected together until each `part` has one of
    each. This takes one sort per bit of `max_jobs`, and no frame has to fit in memory. A frame must
    not contain more than `max_jobs` jobs.
    """
    frame_window = Window.partitionBy("frame")
    queue_window = frame_window.orderBy("ready", "rank").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked_df = _repartition_by_frame(jobs_df).withColumn(
        "rank", row_number().over(frame_window.orderBy(priority_order)) - 1
    )
    used_slot = col("place") + F.max(col("ready") - col("place")).over(queue_window)
    fifo_schedule_df = ranked_df.withColumn(
        "place", row_number().over(queue_window)
    ).withColumn("used", used_slot)
    events_df = fifo_schedule_df.selectExpr(
        "frame",
        "0 AS part",
        "stack(2, ready, false, rank, job, used, true, NULL, NULL) AS (time, is_turn, rank, job)",
    )

    part_window = Window.partitionBy("frame", "part").orderBy("time", "is_turn")
    running_window, preceding_window = (
        part_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    for bit in reversed(range(max(max_jobs - 1, 0).bit_length())):
        rank_bit_sql = f"(shiftright(rank, {bit}) & 1)"
        backlog = F.sum(expr(f"IF(is_turn, -1, 1 - {rank_bit_sql})")).over(
            running_window
        )
        # If a slot takes the backlog to a new minimum, no job in the higher-priority half is pending.
        is_spare = col("backlog") < least(
            F.min("backlog").over(preceding_window), lit(0)
        )
        flagged_df = events_df.withColumn("backlog", backlog).withColumn(
            "is_spare", is_spare
        )
        events_df = with_sql_columns(
            flagged_df, part=f"2 * part + IF(is_turn, int(is_spare), {rank_bit_sql})"
        )
    paired_df = events_df.withColumn("turn", lead("time").over(part_window))
    return paired_df.filter("NOT is_turn").select("frame", "job", "turn")
