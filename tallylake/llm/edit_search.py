"""The cheapest edits that make speakers alternate, by depth-first branch-and-bound. Runs inside tasks.

A sound dialogue is empty, or an optional system turn and then pairs of user and assistant turns.
Each turn is a step, which offers moves between the states of that grammar. A move has a cost and an
audit, the initials of its edits: Delete, Insert, Keep and Rerole. A run of steps can be summed up as
one step, so the same search also joins the parts of a long conversation.
"""

from collections.abc import Iterable, Sequence
from math import inf

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = STATES = range(5)
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

# The state before, the state after, the cost and the audit.
Transition = tuple[int, int, int, str]
Step = Sequence[Transition]

FINAL_STEP: Step = (
    (START, DONE, 0, ""),
    (AFTER_SYSTEM, DONE, 2 * INSERT_COST, "II"),
    (AFTER_USER, DONE, INSERT_COST, "I"),
    (AFTER_ASSISTANT, DONE, 0, ""),
)


def next_role_and_state(state: int) -> tuple[str, int]:
    """Who speaks next, and the state after that."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def turn_step(initial: str, fault: str) -> Step:
    """The best move between each two states for one turn, after up to two inserted ones; a third never pays."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for source in STATES[:DONE]:
        state = source
        for inserted in range(3):
            for target, cost, edit in _candidate_edits(state, initial, fault):
                move = (inserted * INSERT_COST + cost, "I" * inserted + edit)
                best[source, target] = min(move, best.get((source, target), move))
            state = next_role_and_state(state)[1]
    return [(*states, *move) for states, move in best.items()]


def _candidate_edits(
    state: int, initial: str, fault: str
) -> Iterable[tuple[int, int, str]]:
    yield state, DELETE_COST, "D"
    if fault not in (BLANK, DUPLICATE):
        (role, following), penalty = next_role_and_state(state), TRUNCATED_COST * (
            fault == TRUNCATED
        )
        yield (
            (following, penalty, "K")
            if initial == role[0]
            else (following, penalty + REROLE_COST, "R")
        )
        if state == START and initial == "s":
            yield AFTER_SYSTEM, penalty, "K"


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """For each place, a cost that the steps from there on can't undercut, whatever the state.

    The steps are taken singly or in adjacent pairs, each at its cheapest. A pair shows what a clash
    of two speakers must cost.
    """
    bounds = [0] * (len(steps) + 1)
    for at in reversed(range(len(steps))):
        bounds[at] = bounds[at + 1] + min(cost for _, _, cost, _ in steps[at])
        if at + 1 < len(steps):
            onward = [inf] * len(STATES)
            for source, _, cost, _ in steps[at + 1]:
                onward[source] = min(onward[source], cost)
            pair = min(cost + onward[target] for _, target, cost, _ in steps[at])
            bounds[at] = max(bounds[at], bounds[at + 2] + pair)
    return bounds


def find_min_cost_path(
    steps: Sequence[Step], source: int, target: int, bounds: Sequence[int] = ()
) -> tuple[float, str]:
    """The least cost from one state to another, and the least audit of that cost; infinite if there is no way.

    A node is a place and a state. Of two prefixes that reach a node at one cost, neither starts with
    the other, so the lesser stays the lesser whatever follows, and the other can be dropped.
    """
    bounds = bounds or suffix_lower_bounds(steps)
    incumbent = unreached = (inf, "")
    best_prefix = {(0, source): (0, "")}
    stack = [(0, "", 0, source)]
    while stack:
        cost, audit, at, state = stack.pop()
        if (cost + bounds[at], audit) >= incumbent or (cost, audit) > best_prefix[
            at, state
        ]:
            continue
        if at == len(steps):
            if state == target:
                incumbent = (cost, audit)
            continue
        branches = []
        for before, after, price, edits in steps[at]:
            if before == state and (cost + price, audit + edits) < best_prefix.get(
                (at + 1, after), unreached
            ):
                best_prefix[at + 1, after] = (cost + price, audit + edits)
                branches.append((cost + price, audit + edits, at + 1, after))
        stack.extend(sorted(branches, reverse=True))
    return incumbent


def compose_steps(steps: Sequence[Step]) -> Step:
    """A run of steps as one. Each audit shrinks to a letter that sorts as it does."""
    bounds = suffix_lower_bounds(steps)
    ways = [
        (a, b, *find_min_cost_path(steps, a, b, bounds))
        for a in STATES[:DONE]
        for b in _reachable_states(steps, a)
    ]
    ways.sort(key=lambda way: way[-1])
    return [
        (source, target, cost, chr(ord("a") + rank))
        for rank, (source, target, cost, _) in enumerate(ways)
    ]


def _reachable_states(steps: Sequence[Step], source: int) -> set[int]:
    states = {source}
    for step in steps:
        states = {after for before, after, _, _ in step if before in states}
    return states


def trace_path_states(steps: Sequence[Step], source: int, target: int) -> list[int]:
    """The states on the cheapest way through steps that `as_one_step` made, both ends included."""
    states = [source]
    for step, letter in zip(steps, find_min_cost_path(steps, source, target)[1]):
        states.append(
            next(
                after
                for before, after, _, audit in step
                if (before, audit) == (states[-1], letter)
            )
        )
    return states


def apply_edits(
    audit: str, initials: str, state: int
) -> list[tuple[int | None, str | None]]:
    """The repaired turns: the place of the turn that each was, if any, and its new role, if any."""
    turns, place = [], 0
    for edit in audit:
        if edit != "D":
            role, following = next_role_and_state(state)
            turns.append(
                (None if edit == "I" else place, None if edit == "K" else role)
            )
            state = (
                AFTER_SYSTEM if edit == "K" and initials[place] == "s" else following
            )
        place += edit != "I"
    return turns
