"""Suffix automaton over word sequences, with the smallest owner of every match."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """All word sequences of some passages; each state knows the smallest owner its sequences occur in."""

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [0]
        self._last = 0
        self._breaks = 0

    def add_passage(self, words: list[int], owner: int) -> None:
        """Add one passage of non-negative word codes; matches never run from one passage into the next."""
        for word in words:
            self._extend(word, owner)
        self._breaks -= 1
        self._extend(self._breaks, owner)

    def _extend(self, word: int, owner: int) -> None:
        step, link, length = self.step, self.link, self.length
        new, p = len(step), self._last
        step.append({})
        length.append(length[p] + 1)
        self.owner.append(owner)
        while p >= 0 and word not in step[p]:
            step[p][word] = new
            p = link[p]
        if p < 0:
            link.append(0)
        else:
            q = step[p][word]
            if length[q] == length[p] + 1:
                link.append(q)
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                self.owner.append(self.owner[q])
                link.append(copy)
                link.append(link[q])
                while p >= 0 and step[p].get(word) == q:
                    step[p][word] = copy
                    p = link[p]
                link[q] = copy
        self._last = new

    def finish(self) -> None:
        """Carry owners from longer sequences to their suffixes; call once, after the last passage."""
        owner, link = self.owner, self.link
        for state in np.argsort(-np.array(self.length), kind="stable").tolist():
            above = link[state]
            if above > 0 and owner[state] < owner[above]:
                owner[above] = owner[state]

    def matched_windows(self, words: list[int], window: int, owner: int) -> list[bool]:
        """For each run of ``window`` words: whether it occurs in a passage of a smaller owner."""
        step, link, length, owners = self.step, self.link, self.length, self.owner
        found, state, matched = [], 0, 0
        for word in words:
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            following = step[state].get(word)
            if following is None:
                found.append(False)
                continue
            state = following
            matched += 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = window
                found.append(owners[state] < owner)
            else:
                found.append(False)
        return found[window - 1 :]
