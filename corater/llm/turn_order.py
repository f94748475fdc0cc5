"""Find the minimum-cost edit script that puts turns in the order system?, user, assistant, user, assistant, ...

That order is a four-state automaton. A Viterbi-style forward pass keeps a *frontier* with the lowest cost of reaching
each state and stores 22 bits of backpointers per turn, from which the edits are recovered by backtracking. Edits are
abbreviated to their initials: Delete, Insert, Keep and Rerole. Ties go to the lexicographically smallest script.
"""

from collections.abc import Iterator
from dataclasses import dataclass

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# (state, cost above the minimum) pairs, in lexicographic order of the edit scripts that reach them.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)

_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Indexed by state: the next expected role, and the insertions needed to complete the conversation.
_EXPECTED_ROLES = "user", "user", "assistant", "user"
_CLOSING_EDITS = "", "II", "I", ""
# Candidate edits for one turn, in lexicographic order. "ID" is omitted: it costs the same as "DI" and sorts later.
_EDIT_SEQUENCES = "D", "IK", "IR", "K", "R"
_STATE_BITS, _POINTER_BITS = 2, 5


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of applying ``edit`` to a turn with the given ``fault``."""
        penalty = self.truncated if fault == TRUNCATED else 0
        return {
            "D": self.delete,
            "I": self.insert,
            "K": penalty,
            "R": self.rerole + penalty,
        }[edit]


def advance(
    costs: EditCosts, frontier: Frontier, initial: str, fault: str | None
) -> tuple[Frontier, int]:
    """Process one turn whose role starts with ``initial``, returning the next frontier and the turn's backpointers."""
    best: dict[int, tuple[int, int]] = {}
    for state, path_cost in frontier:
        for edit_index, edits in enumerate(
            _EDIT_SEQUENCES[:1] if fault in (BLANK, DUPLICATE) else _EDIT_SEQUENCES
        ):
            *_, next_state = _trace_states(state, edits, initial)
            cost = path_cost + sum(costs.of(edit, fault) for edit in edits)
            if next_state is not None and (
                next_state not in best or cost < best[next_state][0]
            ):
                # Scripts are tried in lexicographic order, so reinserting at the end keeps the states in that order.
                best.pop(next_state, None)
                best[next_state] = cost, edit_index << _STATE_BITS | state
    final_state = min(
        best,
        key=lambda state: best[state][0] + costs.insert * len(_CLOSING_EDITS[state]),
    )
    pointers = sum(
        pointer << _POINTER_BITS * state for state, (_, pointer) in best.items()
    )
    # Two insertions and a deletion let any state follow any other's script, so prune states that trail by more.
    # This leaves few distinct frontiers regardless of conversation length, so their transitions can be memoized.
    min_cost = min(best.values())[0]
    max_gap = 2 * costs.insert + costs.delete
    next_frontier = tuple(
        (state, cost - min_cost)
        for state, (cost, _) in best.items()
        if cost - min_cost <= max_gap
    )
    return next_frontier, pointers << _STATE_BITS | final_state


def step_back(
    pointers: int, state: int | None, initial: str
) -> tuple[int, list[tuple[str, str]]]:
    """Backtrack one turn from ``state`` (None for the last turn); return the prior state and (edit, expected role) pairs."""
    pointers, final_state = divmod(pointers, 2**_STATE_BITS)
    state, closing_edits = (
        (final_state, _CLOSING_EDITS[final_state]) if state is None else (state, "")
    )
    edit_index, prev_state = divmod(
        (pointers >> _POINTER_BITS * state) % 2**_POINTER_BITS, 2**_STATE_BITS
    )
    edits = _EDIT_SEQUENCES[edit_index] + closing_edits
    return prev_state, [
        (edit, _EXPECTED_ROLES[s])
        for edit, s in zip(
            edits, _trace_states(prev_state, edits, initial), strict=False
        )
    ]


def _trace_states(state: int, edits: str, initial: str) -> Iterator[int | None]:
    """Yield the state before each edit, then the final state, which is None if a turn is kept out of order."""
    yield state
    for edit in edits:
        if edit != "D":
            state = _NEXT_STATE.get(
                (state, initial if edit == "K" else _EXPECTED_ROLES[state][0])
            )
        yield state
