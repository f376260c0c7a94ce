"""Probabilistic automata inferred from example strings by merging states.

The examples form a prefix tree whose states know how often they were reached and how often a string
ended there. States are visited breadth first; one whose statistics are compatible with an earlier
state, as far as chance allows for their counts, is merged with it, so repeated structure turns into
loops. What is left is a small automaton that gives every string a probability.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable


def _shape(c: str) -> str:
    """Characters count as digit, letter a-f or g-z of either case, or themselves."""
    if c.isdigit():
        return "0"
    if c.isalpha():
        low = "a" if c.lower() <= "f" else "g"
        return low.upper() if c.isupper() else low
    return c


_SHAPES = {chr(i): _shape(chr(i)) for i in range(128)}


class Automaton:
    """A deterministic automaton with counts: ``reached``, ``ended`` and ``steps`` (shape to state and count)."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.reached, self.ended, self.steps = [0], [0], [{}]
        for text in strings:
            at = 0
            self.reached[0] += 1
            for c in text:
                shape = _SHAPES.get(c, c)
                to, count = self.steps[at].get(shape) or (len(self.reached), 0)
                if not count:
                    self.reached.append(0)
                    self.ended.append(0)
                    self.steps.append({})
                self.steps[at][shape] = (to, count + 1)
                self.reached[to] += 1
                at = to
            self.ended[at] += 1
        self._slack = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        """Whether two shares differ by more than chance allows (Hoeffding's bound)."""
        return abs(f1 / n1 - f2 / n2) > self._slack * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n1, n2 = self.reached[a], self.reached[b]
            if self._differ(self.ended[a], n1, self.ended[b], n2):
                return False
            for shape in self.steps[a].keys() | self.steps[b].keys():
                to1, c1 = self.steps[a].get(shape, (None, 0))
                to2, c2 = self.steps[b].get(shape, (None, 0))
                if self._differ(c1, n1, c2, n2):
                    return False
                if c1 and c2:
                    todo.append((to1, to2))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of the subtree at ``tree`` to the states that its strings reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.reached[a] += self.reached[b]
            self.ended[a] += self.ended[b]
            for shape, (to, count) in self.steps[b].items():
                if shape in self.steps[a]:
                    old, before = self.steps[a][shape]
                    self.steps[a][shape] = (old, before + count)
                    todo.append((old, to))
                else:
                    self.steps[a][shape] = (to, count)

    def _merge_states(self) -> None:
        final, seen = [0], {0}
        border = deque((0, shape) for shape in sorted(self.steps[0]))
        while border:
            parent, shape = border.popleft()
            state, count = self.steps[parent][shape]
            if state in seen:
                continue
            match = next((f for f in final if self._compatible(f, state)), None)
            if match is None:
                final.append(state)
                seen.add(state)
                border.extend((state, s) for s in sorted(self.steps[state]))
            else:
                self.steps[parent][shape] = (match, count)
                self._fold(match, state)
                # Folding may have hung new subtrees below states that are already final.
                border.extend((f, s) for f in final for s, (to, _) in sorted(self.steps[f].items()) if to not in seen)

    def log_likelihood(self, text: str) -> float:
        """Log-probability of the whole string; steps never seen count as one in a few hundred or less."""
        at, total = 0, 0.0
        for c in text:
            n = self.reached[at] + 2
            to, count = self.steps[at].get(_SHAPES.get(c, c), (at, 0))
            total += math.log((count + 0.02) / n)
            at = to
        return total + math.log((self.ended[at] + 0.02) / (self.reached[at] + 2))
