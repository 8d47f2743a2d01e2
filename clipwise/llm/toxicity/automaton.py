"""Levenshtein automata intersected with the trie of a lexicon (Schulz and Mihov 2002).

Each state of the product automaton is the set of trie nodes reachable from the input read so far,
each with its minimum edit distance. States and transitions are built lazily and cached in a
transition table, so a block of words advances with one lookup per character.

Transposing two adjacent characters counts as one edit. Midway through a transposition, the skipped
character is stored with the node as a *pending* symbol that must be read next.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipwise.llm.text.arrays import lengths_to_offsets, to_list_array
from clipwise.llm.text.words import to_code_points
from clipwise.llm.toxicity.word_lists import LEETSPEAK_MAP

MAX_EDITS = 2
NO_TERM = -1

_ROOT = 0
_NOTHING = -1
_UNKNOWN, _DEAD, _START = -1, 0, 1
_MAX_STATES = 100_000

# (trie node, edit distance, pending transposition symbol)
NfaState = tuple[int, int, int]


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


class FuzzyLexicon:
    """Matches a word to the closest term by edit distance that has the same first letter."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        normalized_terms = [
            term.translate(str.maketrans(LEETSPEAK_MAP)) for term in terms
        ]
        symbols = {
            letter: code
            for code, letter in enumerate(sorted(set("".join(normalized_terms))), 1)
        }
        self._width = len(symbols) + 1
        symbols |= {
            leet_char: symbols.get(letter, 0)
            for leet_char, letter in LEETSPEAK_MAP.items()
        }
        self._symbols = np.zeros(ord(max(symbols)) + 2, np.int32)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())

        self._children: list[dict[int, int]] = [{}]
        self._budgets, self._term_at = [0], {}
        for term_id, normalized_term in enumerate(normalized_terms):
            node = _ROOT
            for letter in normalized_term:
                node = self._children[node].setdefault(
                    symbols[letter], len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
                self._budgets[node] = max(
                    self._budgets[node], max_edit_distance(normalized_term)
                )
            self._term_at.setdefault(node, term_id)
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or ``NO_TERM``) and its edit distance.

        Words must be non-empty. Ties go to the term listed first.
        """
        if len(self._states) > _MAX_STATES:
            self._forget()
        lengths = pc.utf8_length(words).to_numpy()
        chars = pc.binary_join(to_list_array(words, [0, len(words)]), "")[0].as_py()
        symbols = self._symbols.take(to_code_points(chars), mode="clip")
        starts = lengths_to_offsets(lengths)
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        depth = 0
        while len(active):
            transitions = states[active] * self._width + symbols[starts[active] + depth]
            for transition in np.unique(
                transitions[self._table[transitions] == _UNKNOWN]
            ).tolist():
                next_state = self._number(self._after(*divmod(transition, self._width)))
                self._table[transition] = next_state
            states[active], depth = self._table[transitions], depth + 1
            active = active[(states[active] != _DEAD) & (lengths[active] > depth)]
        return self._verdicts[states, 1], self._verdicts[states, 0]

    def _forget(self) -> None:
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._table, self._verdicts = np.empty(0, np.int32), np.empty((0, 2), np.int32)
        self._number([])
        self._number([(_ROOT, 0, _NOTHING)])

    def _after(self, state_id: int, symbol: int) -> list[NfaState]:
        """Return the NFA states reached after reading ``symbol``.

        Covers a match, substitution, insertion or transposition, followed by any deletions.
        """
        stack, transpositions, min_edits = [], [], {}
        for node, edits, pending_symbol in self._states[state_id]:
            if pending_symbol != _NOTHING:
                if pending_symbol == symbol:
                    stack.append((node, edits))
                continue
            children = self._children[node]
            if edits < self._budgets[node]:
                stack += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
                transpositions += [
                    (self._children[child][symbol], edits + 1, skipped_symbol)
                    for skipped_symbol, child in children.items()
                    if symbol in self._children[child]
                ]
            if symbol in children:
                stack.append((children[symbol], edits))
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return transpositions + [
            (node, edits, _NOTHING) for node, edits in min_edits.items()
        ]

    def _number(self, nfa_states: Iterable[NfaState]) -> int:
        state = frozenset(nfa_states)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._verdicts):
                extra_rows = state_id + 16
                self._table = np.pad(
                    self._table, (0, extra_rows * self._width), constant_values=_UNKNOWN
                )
                self._verdicts = np.pad(self._verdicts, [(0, extra_rows), (0, 0)])
            candidates = [
                (edits, self._term_at[node])
                for node, edits, pending_symbol in state
                if pending_symbol == _NOTHING and node in self._term_at
            ]
            accepted = [
                candidate
                for candidate in candidates
                if candidate[0] <= max_edit_distance(self.terms[candidate[1]])
            ]
            self._verdicts[state_id] = min(accepted, default=(0, NO_TERM))
        return state_id
