"""Compile regular expressions into a minimal byte-level DFA, stored as transition arrays.

Patterns are ASCII and may use literals, character classes, groups, alternation, greedy quantifiers and ``(?i)``.
Anchors, lookarounds and backreferences are not supported and raise an error.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts that are scanned together.
SEPARATOR = b"\xff"

_TEXT_BYTES = frozenset(range(SEPARATOR[0]))
_SHORTHAND_CLASSES = {
    members[0][1]: name
    for name, (kind, members) in syntax.CATEGORIES.items()
    if kind is syntax.IN
}
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Equivalent bytes share a byte class, which is a column of ``transitions``."""

    byte_classes: np.ndarray  # byte -> class
    transitions: np.ndarray  # state, class -> state
    accepts: np.ndarray  # state, pattern -> whether the state accepts the pattern
    stuck: (
        np.ndarray
    )  # state -> whether it is a dead state, from which no match is possible

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that advance in lockstep, with one vectorised lookup per step. Each lane starts
        speculatively in state 0. If the previous lane ended in another state, the lane is recomputed from that state
        until the two runs converge.
        """
        padded = np.pad(self.byte_classes[data], (0, -len(data) % _LANE_BYTES))
        classes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        states = np.empty(classes.shape, self.transitions.dtype)
        current = np.zeros(classes.shape[1], self.transitions.dtype)
        for step in range(_LANE_BYTES):
            current = states[step] = self.transitions.take(
                current * self.transitions.shape[1] + classes[step]
            )

        dirty_lanes = np.arange(classes.shape[1])
        while (dirty_lanes := dirty_lanes[dirty_lanes + 1 < classes.shape[1]]).size:
            current = states[-1, dirty_lanes]
            dirty_lanes = dirty_lanes + 1
            for step in range(_LANE_BYTES):
                current = self.transitions[current, classes[step, dirty_lanes]]
                differs = current != states[step, dirty_lanes]
                current = current[differs]
                dirty_lanes = dirty_lanes[differs]
                if not dirty_lanes.size:
                    break
                states[step, dirty_lanes] = current
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match beginning at ``start``, or ``start`` if there is none."""
        state, end = 0, start
        for position in range(start, len(data)):
            state = self.transitions[state, self.byte_classes[data[position]]]
            if self.stuck[state]:
                break
            if self.accepts[state, 0]:
                end = position + 1
        return end


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile all patterns into one DFA that scans text in reverse and accepts wherever a match begins."""
    nfa = _NFA(backwards=True)
    nfa.steps[0].append((frozenset(range(256)), 0))
    return nfa.determinise([nfa.add_pattern(pattern) for pattern in patterns])


def compile_anchored(pattern: str) -> Automaton:
    """Compile one pattern into a forward DFA anchored at the start of a match."""
    nfa = _NFA(backwards=False)
    return nfa.determinise([nfa.add_pattern(pattern)])


class _NFA:
    """An NFA built with Thompson's construction. Node 0 is the start node."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.skips: dict[int, list[int]] = defaultdict(list)
        self._nodes = count(1)

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern at the start node and return its accepting node."""
        tree = syntax.parse(pattern.encode("ascii"))
        if tree.getwidth()[0] == 0:
            raise ValueError(f"{pattern} matches the empty text")
        return self._add_sequence(tree, self._after(0), tree.state.flags)

    def _after(self, *sources: int) -> int:
        node = next(self._nodes)
        for source in sources:
            self.skips[source].append(node)
        return node

    def _add_sequence(self, items: Sequence[tuple], node: int, flags: int) -> int:
        for opcode, argument in reversed(items) if self.backwards else items:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, body = argument
                node = self._add_sequence(body, node, (flags | add_flags) & ~del_flags)
            elif opcode is syntax.BRANCH:
                node = self._after(
                    *(
                        self._add_sequence(body, self._after(node), flags)
                        for body in argument[1]
                    )
                )
            elif opcode is syntax.MAX_REPEAT:
                node = self._add_repeat(*argument, node, flags)
            else:
                source, node = node, self._after()
                self.steps[source].append(
                    (_matched_bytes(opcode, argument, flags), node)
                )
        return node

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        body: Sequence[tuple],
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            node = self._add_sequence(body, node, flags)
        exits = [self._after(node)]
        if max_count is syntax.MAXREPEAT:
            self.skips[self._add_sequence(body, exits[0], flags)].append(exits[0])
        else:
            for _ in range(max_count - min_count):
                exits.append(self._add_sequence(body, exits[-1], flags))
        return self._after(*exits)

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, pending = set(), list(nodes)
        while pending:
            if (node := pending.pop()) not in visited:
                visited.add(node)
                pending += self.skips.get(node, ())
        return frozenset(visited)

    def determinise(self, accepting_nodes: list[int]) -> Automaton:
        """Build a minimal DFA by subset construction, in which each reachable set of nodes becomes a state."""
        labels = list({label for edges in self.steps.values() for label, _ in edges})
        membership = np.array(
            [[byte in label for label in labels] for byte in range(256)]
        )
        byte_classes = _factorize_rows(membership).astype(np.uint8)
        classes_by_label = {
            label: set(byte_classes[list(label)].tolist()) for label in labels
        }

        subsets = [self._closure([0])]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            targets = [[] for _ in range(int(byte_classes.max()) + 1)]
            for node in subset:
                for label, target in self.steps.get(node, ()):
                    for byte_class in classes_by_label[label]:
                        targets[byte_class].append(target)
            row = [self._closure(nodes) for nodes in targets]
            for next_subset in row:
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
            transitions.append([state_ids[next_subset] for next_subset in row])
        accepts = np.array(
            [
                [accepting in subset for accepting in accepting_nodes]
                for subset in subsets
            ]
        )
        return _minimise_dfa(byte_classes, np.array(transitions), accepts)


def _matched_bytes(opcode: object, argument: object, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES - frozenset(b"" if flags & re.DOTALL else b"\n")
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _matched_bytes(syntax.LITERAL, argument, flags)
    if opcode is syntax.IN:
        negated = argument[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_matched_bytes(*member, flags) for member in argument[negated:])
        )
        return _TEXT_BYTES - members if negated else members
    if opcode is syntax.CATEGORY:
        return frozenset(
            b"".join(
                re.findall(_SHORTHAND_CLASSES[argument].encode(), bytes(_TEXT_BYTES))
            )
        )
    if opcode not in (syntax.LITERAL, syntax.RANGE):
        raise ValueError(f"An automaton cannot express {opcode}")
    literals = bytes(
        [argument] if opcode is syntax.LITERAL else range(argument[0], argument[1] + 1)
    )
    return (
        frozenset(literals + literals.swapcase() if flags & re.IGNORECASE else literals)
        & _TEXT_BYTES
    )


def _minimise_dfa(
    byte_classes: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: refine the partition until each block holds only equivalent states."""
    blocks = _factorize_rows(accepts)
    while (
        refined := _factorize_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    merged = blocks[transitions[representatives]].astype(np.int32)
    is_dead = (merged == np.arange(len(representatives))[:, None]).all(
        axis=1
    ) & ~accepts[representatives].any(axis=1)
    return Automaton(byte_classes, merged, accepts[representatives], is_dead)


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode each distinct row as an integer, starting from 0 in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array([codes.setdefault(row.tobytes(), len(codes)) for row in rows])
