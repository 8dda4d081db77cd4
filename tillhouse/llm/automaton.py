"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from collections.abc import Sequence
from dataclasses import dataclass
from re import IGNORECASE
from re import _parser as syntax

import numpy as np

from tillhouse.llm.arrays import BOUNDARY_BYTE

MAX_PATTERNS = 63
MAX_STATES = 50_000
LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit `i` of `accepts[state]` is set if the state accepts pattern `i`."""

    transitions: np.ndarray
    accepts: np.ndarray

    @property
    def dead_state(self) -> int:
        """The state from which no pattern can match, or -1 if there is none."""
        is_dead = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        ) & (self.accepts == 0)
        return int(is_dead.argmax()) if is_dead.any() else -1

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively starting from state 0. A lane whose true
        start state differs is then rerun until both runs converge, which usually takes only a few bytes.
        """
        padded = np.pad(
            data, (0, -len(data) % LANE_BYTES), constant_values=BOUNDARY_BYTE
        )
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        table = self.transitions.ravel()
        states = np.empty(columns.shape, np.uint16)
        state = np.zeros(columns.shape[1], np.int32)
        for step, column in enumerate(columns):
            states[step] = state = table.take(state << 8 | column)

        end_states = state
        lanes = np.arange(1, len(state))
        state = state[:-1]
        for step, column in enumerate(columns):
            state = table.take(state << 8 | column[lanes])
            differs = state != states[step, lanes]
            lanes, state = lanes[differs], state[differs]
            states[step, lanes] = state

        # If a lane ends without converging, propagate the correction into the following lanes byte by byte.
        unconverged_lanes = np.flatnonzero(states[-1] != end_states).tolist()
        result = states.T.ravel()[: len(data)]
        table_view = self.transitions.data
        result_view = result.data
        input_view = padded.data
        for lane in unconverged_lanes:
            for position in range((lane + 1) * LANE_BYTES, len(data)):
                if (
                    state := table_view[result_view[position - 1], input_view[position]]
                ) == result_view[position]:
                    break
                result_view[position] = state
        return result


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile patterns into a DFA that is anchored at the first byte by default.

    With `search_backwards`, the DFA instead takes reversed input and accepts at every position where a match starts.

    Patterns may use literals, character classes, groups, alternation, greedy quantifiers and `(?i:...)`; anything else
    raises `ValueError`. No pattern matches `BOUNDARY_BYTE`.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    nfa = _NFA(search_backwards)
    start = nfa.new_state()
    if search_backwards:
        nfa.moves[start].append((frozenset(range(256)), start))
    trees = [syntax.parse(pattern.encode()) for pattern in patterns]
    final_states = [
        nfa.add_sequence(tree, start, bool(tree.state.flags & IGNORECASE))
        for tree in trees
    ]
    table, accepts, byte_classes = _subset_construction(nfa, start, final_states)
    table, accepts = _minimise(table, accepts)
    return Automaton(np.ascontiguousarray(table[:, byte_classes], np.int32), accepts)


class _NFA:
    """A nondeterministic finite automaton, built from Python's regex parse trees using Thompson's construction."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free_moves: list[list[int]] = []

    def new_state(self, *epsilon_sources: int) -> int:
        self.moves.append([])
        self.free_moves.append([])
        for source in epsilon_sources:
            self.free_moves[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def add_sequence(self, items, state: int, ignore_case: bool) -> int:
        for opcode, value in reversed(items) if self.backwards else items:
            state = self._add_item(opcode, value, state, ignore_case)
        return state

    def _add_item(self, opcode, value, state: int, ignore_case: bool) -> int:
        if opcode is syntax.SUBPATTERN:
            _, flags_on, flags_off, items = value
            return self.add_sequence(
                items,
                state,
                bool(ignore_case or flags_on & IGNORECASE)
                and not flags_off & IGNORECASE,
            )
        if opcode is syntax.BRANCH:
            return self.new_state(
                *[self.add_sequence(items, state, ignore_case) for items in value[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            return self._add_repeat(*value, state, ignore_case)
        target = self.new_state()
        self.moves[state].append(
            (_byte_set(opcode, value, ignore_case) - {BOUNDARY_BYTE}, target)
        )
        return target

    def _add_repeat(
        self, min_count: int, max_count: int, items, state: int, ignore_case: bool
    ) -> int:
        for _ in range(min_count):
            state = self.add_sequence(items, state, ignore_case)
        if max_count == syntax.MAXREPEAT:
            loop_state = self.new_state(state)
            self.free_moves[self.add_sequence(items, loop_state, ignore_case)].append(
                loop_state
            )
            return self.new_state(loop_state)
        end_states = [state]
        for _ in range(max_count - min_count):
            end_states.append(self.add_sequence(items, end_states[-1], ignore_case))
        return self.new_state(*end_states)

    def closure(self, states) -> frozenset[int]:
        visited, stack = set(states), list(states)
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _byte_set(opcode, value, ignore_case: bool) -> frozenset[int]:
    all_bytes = frozenset(range(256))
    if opcode is syntax.ANY:
        return all_bytes - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return all_bytes - _byte_set(syntax.LITERAL, value, ignore_case)
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_byte_set(*item, ignore_case) for item in value[negated:])
        )
        return all_bytes - members if negated else members
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        members = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return frozenset(members + members.swapcase() if ignore_case else members)
    raise ValueError(f"A pattern uses {opcode}, which the automaton does not support.")


def _subset_construction(
    nfa: _NFA, start: int, final_states: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA, grouping bytes that no pattern distinguishes into equivalence classes.

    Returns the transition table by state and byte class, each state's accept bitmask, and each byte's class.
    """
    byte_sets = list({members for moves in nfa.moves for members, _ in moves})
    membership = np.array(
        [[byte in members for members in byte_sets] for byte in range(256)]
    )
    _, byte_classes = np.unique(membership, axis=0, return_inverse=True)
    classes_by_byte_set = {
        members: set(byte_classes[list(members)].tolist()) for members in byte_sets
    }

    subsets, table = [nfa.closure([start])], []
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        targets = [[] for _ in range(byte_classes.max() + 1)]
        for members, target in (move for state in subset for move in nfa.moves[state]):
            for byte_class in classes_by_byte_set[members]:
                targets[byte_class].append(target)
        successors = [nfa.closure(states) for states in targets]
        for successor in successors:
            if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                subsets.append(successor)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; use fewer counted repeats."
            )
        table.append([state_ids[successor] for successor in successors])
    accepts = [
        sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return np.array(table), np.array(accepts, np.int64), byte_classes


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm.

    Groups of states are split until all states in a group accept the same patterns and transition to the same groups.
    """
    groups = np.zeros(len(table), np.int64)
    num_groups = 0
    while groups.max() + 1 > num_groups:
        num_groups, group_ids = groups.max() + 1, {}
        signatures = np.column_stack([accepts, groups[table]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
    _, representatives = np.unique(groups, return_index=True)
    return groups[table[representatives]], accepts[representatives]
