"""Distributed earliest-deadline-first (EDF) scheduling of source blocks.

Time is split into segments (the ``stretch`` column) in which a bounded number of blocks is released
or scheduled, and the blocks are partitioned into equal-sized priority bands. Three passes reproduce
the sequential EDF order exactly, with task size independent of the number of blocks or sources:

1. The blocks released within each segment are scheduled in isolation. Any block that overflows its
   segment is deferred to the next one.
2. Any subset of ready blocks now fits a segment with enough slots, so only counts matter. Each band
   receives the number of higher-priority blocks that become ready in each segment, computes the
   remaining capacity, and allocates it to its own blocks.
3. Each segment schedules the blocks allocated to it.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewright.llm.words import Batches
from quotewright.sources.scratch import materialize

# Approximate maximum number of blocks scheduled per task.
_TASK_BLOCKS = 250_000


def time_window(period: int) -> dict[str, Column]:
    """Return ``release`` and ``deadline`` columns for a ``block`` index, null if ``weight`` is 0."""
    start_sql = f"CAST(block AS decimal(15, 0)) * {period}"
    return {
        "release": F.expr(f"{start_sql} div nullif(weight, 0)"),
        "deadline": F.expr(
            f"({start_sql} + {period} + weight - 1) div nullif(weight, 0)"
        ),
    }


def assign_edf_slots(
    releases: Sequence[int], deadlines: Sequence[int], streams: Sequence
) -> list[int]:
    """Return each block's EDF slot. Ties go to the lower stream; slots with no ready block idle."""
    slots = [0] * len(releases)
    pending = sorted(range(len(releases)), key=releases.__getitem__, reverse=True)
    ready: list[tuple] = []
    slot = 0
    while pending or ready:
        if not ready:
            slot = max(slot, releases[pending[-1]])
        while pending and releases[pending[-1]] <= slot:
            block = pending.pop()
            heapq.heappush(ready, (deadlines[block], streams[block], block))
        slots[heapq.heappop(ready)[-1]] = slot
        slot += 1
    return slots


def schedule_blocks(streams: DataFrame, period: int, total: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each ``stream``, plus its first missing block.

    The missing block is flagged ``is_missing``. Each stream has a ``blocks`` count and a
    ``weight``. The weights must sum to ``period``, and the number of blocks, including the missing
    ones, must not exceed ``total``.
    """
    shuffle_partitions = int(
        streams.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(shuffle_partitions, total // _TASK_BLOCKS + 1)
    chunk_size = total // num_tasks + 1
    blocks = materialize(
        streams.filter("weight > 0")
        .selectExpr("*", f"explode(sequence(0L, blocks, {chunk_size}L)) AS start")
        .repartition("stream", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {chunk_size - 1}, blocks))) AS block",
        )
        .withColumns(time_window(period))
        .selectExpr(
            "stream", "block", "block = blocks AS is_missing", "release", "deadline"
        )
        .repartitionByRange(num_tasks, "deadline", "stream")
        .selectExpr("*", "spark_partition_id() AS band", "0L AS stretch")
    )
    starts = _compute_segment_starts(blocks, num_tasks)
    ends = np.append(starts[1:], np.iinfo(np.int64).max)

    def assign_release_segments(batches: Batches) -> Batches:
        for batch in batches:
            yield _reassign_segments(
                batch, starts.searchsorted(batch["release"].to_numpy(), "right") - 1
            )

    def compute_segment_slots(group: pa.Table) -> np.ndarray:
        return _slots(
            group,
            np.maximum(
                group["release"].to_numpy(), starts[group["stretch"].to_numpy()]
            ),
        )

    def defer_overflow(group: pa.Table) -> pa.Table:
        segments = group["stretch"].to_numpy()
        return _reassign_segments(
            group, segments + (compute_segment_slots(group) >= ends[segments])
        )

    def allocate_capacity(group: pa.Table, higher_priority: pa.Table) -> pa.Table:
        capacity = np.minimum(ends - starts, total)
        capacity[higher_priority["stretch"].to_numpy()] -= higher_priority[
            "ahead"
        ].to_numpy()
        capacity_offsets = np.maximum.accumulate(np.append(0, capacity.cumsum()))
        positions = _slots(group, capacity_offsets[group["stretch"].to_numpy()])
        return _reassign_segments(
            group, capacity_offsets.searchsorted(positions, "right") - 1
        )

    def schedule_segment(group: pa.Table) -> pa.Table:
        slots = pa.array(compute_segment_slots(group))
        return group.select(["stream", "block", "is_missing"]).append_column(
            "slot", slots
        )

    # Any number of blocks can be released exactly at a segment's start. They fit any of its slots,
    # so they can be split into separate groups by band.
    subgroup_key = F.expr(f"if(release IN ({', '.join(map(str, starts))}), band, -1)")
    segmented = blocks.mapInArrow(assign_release_segments, blocks.schema)
    ready = materialize(
        segmented.groupBy("stretch", subgroup_key).applyInArrow(
            defer_overflow, blocks.schema
        )
    )
    by_band = ready.groupBy("band").cogroup(
        _count_higher_priority_blocks(ready, num_tasks).groupBy("band")
    )
    allocated = by_band.applyInArrow(allocate_capacity, blocks.schema)
    output_schema = "stream string, block long, is_missing boolean, slot long"
    return materialize(
        allocated.groupBy("stretch").applyInArrow(schedule_segment, output_schema)
    )


def _compute_segment_starts(blocks: DataFrame, num_tasks: int) -> np.ndarray:
    """Return segment boundaries: each release partition's first release and earliest free slot."""
    by_release = blocks.repartitionByRange(num_tasks, "release", "stream")
    partition_stats = by_release.groupBy(F.spark_partition_id()).agg(
        F.min("release"), F.count("*")
    )
    starts, busy_until = {0}, 0
    for _, release, count in sorted(partition_stats.collect()):
        busy_until = max(busy_until, release)
        starts |= {release, busy_until}
        busy_until += count
    return np.array(sorted(starts))


def _count_higher_priority_blocks(ready: DataFrame, bands: int) -> DataFrame:
    """Count blocks from earlier bands that become ready (``ahead``), per ``band`` and ``stretch``."""
    priority_window = Window.partitionBy("stretch").orderBy("band")
    counts = ready.groupBy("stretch", "band").count()
    cumulative_counts = counts.withColumns(
        {
            "ahead": F.sum("count").over(priority_window),
            "until": F.lead("band", default=bands).over(priority_window),
        }
    )
    later_bands = "explode(sequence(band + 1, until)) AS band"
    return materialize(cumulative_counts.selectExpr("stretch", "ahead", later_bands))


def _slots(blocks: pa.Table, releases: np.ndarray) -> np.ndarray:
    deadlines, streams = (
        blocks[name].to_numpy().tolist() for name in ("deadline", "stream")
    )
    return np.array(assign_edf_slots(releases.tolist(), deadlines, streams), np.int64)


def _reassign_segments(
    blocks: pa.Table | pa.RecordBatch, segments: np.ndarray
) -> pa.Table | pa.RecordBatch:
    return blocks.drop_columns("stretch").append_column(
        "stretch", pa.array(segments, pa.int64())
    )
