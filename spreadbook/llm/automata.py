"""Probabilistic automata, inferred from example strings by merging compatible states of their prefix tree."""

from __future__ import annotations

from collections import deque
from math import log, sqrt

import numpy as np


class Automaton:
    """States with counted ends and counted moves by byte. State 0 is the start.

    Starts as the prefix tree of the examples. Two states are merged if the shares of strings that end there or go on
    with each byte differ by no more than chance allows, and so do those of the states that follow (Hoeffding's bound).
    """

    def __init__(self, examples: list[bytes], doubt: float = 0.05):
        self.moves: list[dict[int, list[int]]] = [{}]  # byte: next state, strings
        self.ends, self.visits = [0], [0]
        self.margin = sqrt(0.5 * log(2 / doubt))
        for example in examples:
            state = 0
            self.visits[0] += 1
            for byte in example:
                if byte not in self.moves[state]:
                    self.moves[state][byte] = [len(self.moves), 0]
                    self.moves.append({})
                    self.ends.append(0)
                    self.visits.append(0)
                move = self.moves[state][byte]
                move[1] += 1
                state = move[0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        kept, waiting = [0], deque((0, byte) for byte in sorted(self.moves[0]))
        while waiting:
            parent, byte = waiting.popleft()
            state = self.moves[parent][byte][0]
            if state in kept:
                continue
            for other in kept:
                if self._compatible(other, state):
                    self.moves[parent][byte][0] = other
                    self._fold(other, state)
                    # Kept states may have got moves to states that were not reached before.
                    waiting.extend((x, b) for x in kept for b, move in self.moves[x].items() if move[0] not in kept and (x, b) not in waiting)
                    break
            else:
                kept.append(state)
                waiting.extend((state, b) for b in sorted(self.moves[state]))
        self.kept = kept

    def _differ(self, a: int, of_a: int, b: int, of_b: int) -> bool:
        return abs(a / of_a - b / of_b) > self.margin * (1 / sqrt(of_a) + 1 / sqrt(of_b))

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for byte in self.moves[a].keys() | self.moves[b].keys():
                to_a, to_b = self.moves[a].get(byte, (None, 0)), self.moves[b].get(byte, (None, 0))
                if self._differ(to_a[1], n, to_b[1], m):
                    return False
                if to_a[1] and to_b[1] and to_a[0] != to_b[0]:
                    pairs.append((to_a[0], to_b[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a state of the tree, and all below it, to another state."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for byte, (to, n) in self.moves[b].items():
                if byte in self.moves[a]:
                    self.moves[a][byte][1] += n
                    pairs.append((self.moves[a][byte][0], to))
                else:
                    self.moves[a][byte] = [to, n]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By state and byte: the next state, and the logarithms of the chances of the byte; by state, that of an end.

        A byte that never followed has a small chance and leads to the start.
        """
        number = {state: i for i, state in enumerate(self.kept)}
        to, chance = np.zeros((len(number), 256), np.int64), np.full((len(number), 256), 1 / 256)
        ends = np.full(len(number), 1 / 256)
        for state, i in number.items():
            for byte, (after, n) in self.moves[state].items():
                to[i, byte] = number[after]
                chance[i, byte] += n
            ends[i] += self.ends[state]
            chance[i] /= self.visits[state] + 257 / 256
            ends[i] /= self.visits[state] + 257 / 256
        return to, np.log(chance), np.log(ends)


def likelihoods(tables: tuple[np.ndarray, np.ndarray, np.ndarray], data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The logarithm of each string's chance. Strings are `sizes` bytes of `data` from `starts` on."""
    to, chance, ends = tables
    order = np.argsort(-sizes, kind="stable")
    states, sums = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
    active, position = len(order), 0
    while True:
        active = np.searchsorted(-sizes[order], -position)  # strings that go on
        if active < 16:
            break
        some = order[:active]
        byte = data[starts[some] + position]
        sums[some] += chance[states[some], byte]
        states[some] = to[states[some], byte]
        position += 1
    for i in order[:active].tolist():  # a few very long ones
        state, rest = int(states[i]), data[starts[i] + position : starts[i] + sizes[i]]
        path = np.empty(len(rest), np.int64)
        for at, byte in enumerate(rest.tolist()):
            path[at] = state
            state = to[state, byte]
        sums[i] += chance[path, rest].sum()
        states[i] = state
    return sums + ends[states]
