"""Results for recently used words."""

from __future__ import annotations

from collections.abc import Iterable


class Recent(dict):
    """Maps words to results and forgets those that have not been asked for lately.

    When ``size`` results have gathered, they become the old ones, and the old
    ones not asked for since are dropped. So about twice ``size`` are held.
    """

    def __init__(self, size: int) -> None:
        super().__init__()
        self.size, self.old = size, {}

    def __missing__(self, word):
        if (result := self.old.get(word)) is not None:
            self[word] = result
        return result

    def _forget(self) -> None:
        if len(self) > self.size:
            self.old = dict(self)
            self.clear()

    def recall(self, words: Iterable) -> list:
        """The result of each word, or None where there is none."""
        self._forget()
        return list(map(self.__getitem__, words))

    def missing(self, words: Iterable) -> list:
        """The distinct words without a result; all others can then be looked up."""
        self._forget()
        missing = []
        for word in set(words):
            if word not in self:
                if word in self.old:
                    self[word] = self.old[word]
                else:
                    missing.append(word)
        return missing
