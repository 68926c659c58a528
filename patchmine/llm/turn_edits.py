"""Minimum-cost edits that make a conversation's turns alternate, using Hirschberg's algorithm (CACM, 1975).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state machine
recognizes this structure. Forward and backward passes compute costs up to the midpoint, the optimal midpoint state is
fixed, and each half is solved recursively, so no backpointer table is needed.

Each row is encoded as one character, its kind: the initial of its role (``o`` for any other role), in upper case if its
text was truncated, or ``x`` if it must be deleted. ``$`` marks the end of the conversation. The audit string lists the
edits in order by initial: Keep, Rerole, Delete and Insert. Ties in cost go to the lexicographically smallest audit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
UNUSABLE, END = "x", "$"

# (expected role, next state) for each state.
_EXPECTED_TURN_BY_STATE = [
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
]

# Costs for a sequence of rows, indexed by start state. Each dict maps end state to cost, ordered by audit string.
TransitionCosts = Sequence[dict[int, int]]


class Move(NamedTuple):
    """The edits for one row: any insertions, then the row's own edit. ``turns`` holds (is inserted, new role) pairs."""

    cost: int
    audit: str
    turns: tuple[tuple[bool, str | None], ...] = ()

    def then(self, cost: int, edit: str, *turns: tuple[bool, str | None]) -> "Move":
        return Move(self.cost + cost, self.audit + edit, self.turns + turns)


@dataclass(frozen=True)
class EditCostModel:
    """The cost of each edit operation. ``truncated`` is an extra penalty for keeping a row with truncated text."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every edit must cost something")

    def passage(self, kinds: str) -> TransitionCosts:
        """Summarize rows as at most 16 state-to-state costs, which is all the rest of the conversation depends on."""
        steps = [self._passages[kind] for kind in kinds]
        return [_forward_costs(steps, state) for state in STATES]

    def repair(
        self, kinds: str, start_state: int = START, end_state: int = START
    ) -> dict:
        """Return the ``cost``, ``audit`` and ``turns`` of the optimal repair of the rows between two states.

        Each turn has a source ``row`` (None if inserted) and a new ``role`` (None if unchanged).
        """
        states = find_optimal_states(
            [self._passages[kind] for kind in kinds], start_state, end_state
        )
        moves = [
            self._moves[kind][source][target]
            for kind, source, target in zip(kinds, [start_state, *states], states)
        ]
        turns = [
            {"row": None if is_inserted else row, "role": role}
            for row, move in enumerate(moves)
            for is_inserted, role in move.turns
        ]
        audit = "".join(move.audit for move in moves)
        return {
            "cost": sum(move.cost for move in moves),
            "audit": audit,
            "turns": turns,
        }

    @cached_property
    def _moves(self) -> dict[str, list[dict[int, Move]]]:
        return {
            kind: [self._best_moves(kind, state) for state in STATES]
            for kind in "suaoSUAO" + UNUSABLE + END
        }

    @cached_property
    def _passages(self) -> dict[str, TransitionCosts]:
        return {
            kind: [
                {target: move.cost for target, move in moves.items()}
                for moves in moves_by_state
            ]
            for kind, moves_by_state in self._moves.items()
        }

    def _best_moves(self, kind: str, state: int) -> dict[int, Move]:
        candidates = []
        insertions = Move(0, "")
        penalty = self.truncated * kind.isupper()
        # Try up to two insertions; a third would only cycle back to the state reached after the first.
        for _ in range(3):
            role, next_state = _EXPECTED_TURN_BY_STATE[state]
            if kind != END:
                candidates.append((insertions.then(self.delete, "D"), state))
            elif state in (START, AFTER_ASSISTANT):
                candidates.append((insertions, START))
            if kind not in (END, UNUSABLE):
                candidates.append(
                    (
                        insertions.then(self.rerole + penalty, "R", (False, role)),
                        next_state,
                    )
                )
            if kind.lower() == role[0]:
                candidates.append(
                    (insertions.then(penalty, "K", (False, None)), next_state)
                )
            elif kind.lower() == "s" and state == START:
                candidates.append(
                    (insertions.then(penalty, "K", (False, None)), AFTER_SYSTEM)
                )
            insertions = insertions.then(self.insert, "I", (True, role))
            state = next_state
        best_moves = {target: move for move, target in sorted(candidates, reverse=True)}
        return dict(sorted(best_moves.items(), key=lambda item: item[1].audit))


def find_optimal_states(
    steps: Sequence[TransitionCosts], start_state: int, end_state: int
) -> list[int]:
    """Return the state after each step on the minimum-cost path, breaking ties by audit. ``steps`` must be non-empty.

    All partial audits up to the midpoint end with the edit of the same row, so none is a prefix of another. The
    smallest one on a minimum-cost path is therefore a prefix of the smallest complete audit.
    """
    if len(steps) == 1:
        return [end_state]
    mid = len(steps) // 2
    forward = _forward_costs(steps[:mid], start_state)
    backward = _backward_costs(steps[mid:], end_state)
    mid_state = min(forward, key=lambda state: forward[state] + backward[state])
    return find_optimal_states(
        steps[:mid], start_state, mid_state
    ) + find_optimal_states(steps[mid:], mid_state, end_state)


def _forward_costs(
    steps: Sequence[TransitionCosts], start_state: int
) -> dict[int, int]:
    """Return the minimum cost of reaching each state after ``steps``, preserving the audit order of the candidates."""
    costs = {start_state: 0}
    for step in steps:
        previous_costs, costs = costs, {}
        for state, path_cost in previous_costs.items():
            for target, step_cost in step[state].items():
                if path_cost + step_cost < costs.get(target, math.inf):
                    costs.pop(target, None)
                    costs[target] = path_cost + step_cost
    return costs


def _backward_costs(steps: Sequence[TransitionCosts], end_state: int) -> list[float]:
    """Return the minimum cost of reaching ``end_state`` from each state through ``steps``."""
    costs = [0 if state == end_state else math.inf for state in STATES]
    for step in reversed(steps):
        costs = [
            min(step_cost + costs[target] for target, step_cost in transitions.items())
            for transitions in step
        ]
    return costs
