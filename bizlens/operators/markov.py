"""Chains of steps: what each step contributes to how they end."""

from __future__ import annotations

import numpy as np


def removal_effects(moves: list[tuple[str | None, str | None, bool, int]]) -> dict[str, float | None]:
    """For each step, the share of good endings that would be lost if every arrival there ended badly.

    ``moves`` counts moves as (from, to, good, count): from null is the start, to null an
    ending, which ``good`` tells apart. They are a first-order Markov chain, small enough for one
    matrix: a row for each kind of step. Null if no path ends well.
    """
    steps = sorted({s for move in moves for s in move[:2] if s is not None})
    place = {None: 0} | {step: i for i, step in enumerate(steps, 1)}
    passed, good = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for source, target, ends_well, count in moves:
        total[place[source]] += count
        if target is not None:
            passed[place[source], place[target]] += count
        elif ends_well:
            good[place[source]] += count
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(place)) - passed / total[:, None])  # expected visits of each step from each other
    ends = visits @ (good / total)
    reached = visits[0] / visits.diagonal()
    return {step: float(reached[i] * ends[i] / ends[0]) if ends[0] > 0 else None for step, i in place.items() if step is not None}
