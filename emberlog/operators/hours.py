"""Find the hours affected by a micro-batch, to limit how much stored history it has to read."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from emberlog.functions.time import HOUR, to_micros, period_index

_MAX_HOURS = 10_000
_MAX_SPANS = 32
_UNBOUNDED_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class Hours:
    """Time ranges with inclusive bounds in epoch microseconds.

    The ranges always cover the source data but may be wider, so use them only to prune reads.
    """

    spans: Sequence[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "Hours":
        """Return the hours present in `df`, padded by `margin`. A single late row adds only its own hour."""
        distinct_hours = (
            df.dropna(subset=time_col).select(period_index(time_col, HOUR)).distinct()
        )
        hours = sorted(
            hour for (hour,) in distinct_hours.limit(_MAX_HOURS + 1).collect()
        )
        if len(hours) > _MAX_HOURS:
            return cls([_UNBOUNDED_RANGE])
        gaps = [
            (current - previous, index)
            for index, (previous, current) in enumerate(pairwise(hours), 1)
        ]
        split_points = [
            index for gap, index in sorted(gaps)[1 - _MAX_SPANS :] if gap > 1
        ]
        spans = [
            (
                hours[start] * to_micros(HOUR) - to_micros(margin),
                (hours[end - 1] + 1) * to_micros(HOUR) - 1 + to_micros(margin),
            )
            for start, end in pairwise(sorted({0, *split_points, len(hours)}))
        ]
        return cls(
            [
                (max(start, _UNBOUNDED_RANGE[0]), min(end, _UNBOUNDED_RANGE[1]))
                for start, end in spans
            ]
        )

    @classmethod
    def from_first_of(cls, df: DataFrame, time_col: str) -> "Hours":
        """Return an open-ended range from the earliest timestamp, or no ranges if `df` is empty."""
        start = df.agg(unix_micros(F.min(time_col))).first()[0]
        return cls([] if start is None else [(start, _UNBOUNDED_RANGE[1])])

    def onwards(self) -> "Hours":
        """Return the first range made open-ended, covering the end of any interval that overlaps a range."""
        return Hours([(start, _UNBOUNDED_RANGE[1]) for start, _ in self.spans[:1]])

    def touch(self, period: int, width: timedelta) -> bool:
        """Return whether any range overlaps `period`, as numbered by `period_index`."""
        return any(
            start // to_micros(width) <= period <= end // to_micros(width)
            for start, end in self.spans
        )

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for rows whose interval overlaps a range. Literal bounds enable file skipping."""
        predicates = (
            (col(end_col) >= timestamp_micros(lit(start)))
            & (col(start_col) <= timestamp_micros(lit(end)))
            for start, end in self.spans
        )
        return reduce(operator.or_, predicates, lit(False))

    def hold(self, time_col: str) -> Column:
        """Build a predicate for rows whose timestamp falls within a range."""
        return self.overlap(time_col, time_col)
