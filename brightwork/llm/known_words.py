"""A task's memory of encoded words, and texts put together from it."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


class KnownWords:
    """Token ids of the words that were seen lately.

    Words of many texts are numbered by Arrow, and only those that are not known are encoded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[np.ndarray]], size: int):
        #: ``size`` newer words push out the older ones, so up to twice as many are kept.
        self.encode, self.size = encode, size
        # The bytes of each word's ids.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def join(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as lists of words: all of them, joined, and where each text's begin."""
        numbered = texts.flatten().dictionary_encode()
        found = self.look_up(numbered.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(found), np.int32)
        number = numbered.indices.to_numpy()
        sizes = sizes[number]
        upto = np.r_[0, np.cumsum(sizes)]
        ids = ids[np.arange(upto[-1]) + np.repeat(starts[number] - upto[:-1], sizes)]
        return ids, upto[np.r_[0, np.cumsum(texts.value_lengths().to_numpy())]]

    def look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(words[i])
        new = [i for i in missing if found[i] is None]
        for i, ids in zip(new, self.encode([words[i] for i in new])):
            found[i] = ids.astype(np.int32).tobytes()
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        self.recent.update((words[i], found[i]) for i in missing)
        return found
