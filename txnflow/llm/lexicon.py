"""A lexicon searched with typing errors allowed: trie and Levenshtein automaton as one lazy automaton."""

from __future__ import annotations


class FuzzyLexicon:
    """Finds terms in words, exactly or with one typing error.

    `words` match a whole word; those of at least `fuzzy_length` letters also
    match with one letter replaced, missing, added or two neighbours swapped.
    `stems` match the start of a longer word, exactly. A state of the
    automaton is the set of (trie node, errors so far) that the letters read
    can stand for. States and moves are built when first needed and kept, so
    a word costs one look-up per letter and most words end after a few.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float], fuzzy_length: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.fuzzy: set[int] = set()
        for terms, ends in ((words, self.whole), (stems, self.stem)):
            for term, weight in terms.items():
                path = self._insert(term)
                ends[path[-1]] = weight
                if ends is self.whole and len(term) >= fuzzy_length:
                    self.fuzzy.update(path)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.stem_weight: list[float] = []
        self.start = self._state({(0, 0, "")})

    def _insert(self, term: str) -> list[int]:
        path = [0]
        for letter in term:
            node = self.children[path[-1]].get(letter)
            if node is None:
                node = self.children[path[-1]][letter] = len(self.children)
                self.children.append({})
            path.append(node)
        return path

    def _state(self, found: set[tuple[int, int, str]]) -> int:
        key = frozenset(found)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            self.stem_weight.append(max((self.stem.get(n, 0.0) for n, errors, due in key if not errors and not due), default=0.0))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        """A third component in a state's members is a letter still due after a swap."""
        found: set[tuple[int, int, str]] = set()
        for node, errors, due in self.sets[state]:
            if due:
                if letter == due:
                    found.add((node, errors, ""))
                continue
            if letter in self.children[node]:
                found.add((self.children[node][letter], errors, ""))
            if errors or node not in self.fuzzy:
                continue
            found.add((node, 1, ""))  # an added letter
            for missed, child in self.children[node].items():
                if child not in self.fuzzy:
                    continue
                found.add((child, 1, ""))  # a replaced letter
                if letter in self.children[child]:
                    after = self.children[child][letter]
                    found.add((after, 1, ""))  # a missing letter
                    found.add((after, 1, missed))  # two letters swapped
        self.moves[state][letter] = target = self._state(found)
        return target

    def find(self, word: str) -> tuple[float, bool]:
        """(weight, misspelled) of the best match; weight 0 if there is none."""
        state, best = self.start, 0.0
        for letter in word:
            state = self.moves[state].get(letter) if letter in self.moves[state] else self._move(state, letter)
            best = max(best, self.stem_weight[state])
            if not self.sets[state]:
                return best, False
        exact = near = 0.0
        for node, errors, due in self.sets[state]:
            if due:
                continue
            if not errors:
                exact = max(exact, self.whole.get(node, 0.0))
            elif node in self.fuzzy:
                near = max(near, self.whole.get(node, 0.0))
            # The last letter of the term may be the missing one.
            if not errors and node in self.fuzzy:
                near = max([near, *(self.whole.get(c, 0.0) for c in self.children[node].values() if c in self.fuzzy)])
        best = max(best, exact)
        return (best, False) if best else (near, near > 0)
