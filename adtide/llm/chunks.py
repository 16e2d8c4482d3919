"""Split texts where a byte-level BPE tokenizer never joins, and cache per chunk.

The tokenizer's split pattern attaches a single space to the word after it.
Cutting a text before every single space that stands between two
non-space characters therefore changes no token, so a value such as a
chunk's ids can be computed once and reused for every repetition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

_CUT = re.compile(r"(?<=\S) (?=\S)")
MAX_ENTRIES = 1_000_000
MAX_CACHED_CHARS = 64


class ChunkCache:
    """Value of each chunk of a text, from ``compute(chunks)`` in batches.

    The cache holds at most ``max_entries`` short chunks and starts afresh
    when full, so a task's memory does not grow with its input.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence], max_entries: int = MAX_ENTRIES):
        self.compute = compute
        self.max_entries = max_entries
        self.known: dict[str, object] = {}

    def values(self, texts: Sequence[str]) -> list[list]:
        """For every text the values of its chunks in order."""
        if len(self.known) > self.max_entries:
            self.known = {}
        known = self.known
        heads, found, open_ = [], [], []
        for text in texts:
            parts = text.split(" ")
            values = list(map(known.get, parts))
            absent = [i for i, v in enumerate(values) if v is None]
            if len(parts) > 1 and (_open_end(parts[0]) or any(_open_end(parts[i]) for i in absent if i)):
                parts = _CUT.split(text)
                values = list(map(known.get, parts))
                absent = [i for i, v in enumerate(values) if v is None]
            heads.append(parts[0])
            found.append(values)
            open_.append([(i, parts[i]) for i in absent if i])
        names = list({p for places in open_ for _, p in places})
        fresh = dict(zip(names, self.compute([" " + p for p in names]))) if names else {}
        known.update((p, v) for p, v in fresh.items() if len(p) <= MAX_CACHED_CHARS and not _open_end(p))
        for values, places, first in zip(found, open_, self.compute(heads)):
            for i, p in places:
                values[i] = fresh[p]
            values[0] = first
        return found


def _open_end(part: str) -> bool:
    """Whether white space may continue beyond a part, so that it is no place to cut."""
    return not part or part[0].isspace() or part[-1].isspace()
