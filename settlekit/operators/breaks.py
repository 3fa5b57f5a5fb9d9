"""Dates the lasting changes of a series, by the division that fits it best.

Periods are judged by the distance of their values from the period's median, so
single outliers move nothing. Every break costs a fixed penalty. The best division
up to each row follows from the best ones up to earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappush, heappushpop

DIGITS = 9  # costs that agree to this many decimals are equal


def _costs_back(values: Sequence[float], least: int) -> list[float]:
    """Distance from the median of the last ``least``, ``least`` + 1, ... values, up to all of them."""
    low, high, below, above = [], [], 0.0, 0.0  # halves around the median, and their sums
    out = []
    for n, value in enumerate(reversed(values), 1):
        if n % 2:
            moved = -heappushpop(low, -value)
            below, above = below + value - moved, above + moved
            heappush(high, moved)
        else:
            moved = heappushpop(high, value)
            below, above = below + moved, above + value - moved
            heappush(low, -moved)
        if n >= least:
            middle = high[0] if n % 2 else 0.0
            out.append(above - below - middle)
    return out


def best_division(values: Sequence[float], least: int, penalty: float) -> list[int]:
    """Where periods begin, the first one at 0, in the division of least cost.

    The cost is the sum of each value's distance from its period's median, plus
    ``penalty`` for each break. Periods have ``least`` values or more; fewer values
    than that are one period. Of equal divisions the one with fewest breaks is
    taken, then the one whose first differing break is earliest.
    """
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, (0,))}
    for end in range(least, len(values) + 1):
        if end < 2 * least:
            best[end] = (round(_costs_back(values[:end], end)[0], DIGITS), 0, (0,))
            continue
        found = []
        for n, cost in enumerate(_costs_back(values[:end], least), least):
            start = end - n
            if start == 0:
                found.append((round(cost, DIGITS), 0, (0,)))
            elif start >= least:
                before, breaks, starts = best[start]
                found.append((round(before + cost + penalty, DIGITS), breaks + 1, (*starts, start)))
        best[end] = min(found)
    return list(best[len(values)][2]) if len(values) >= least else [0]
