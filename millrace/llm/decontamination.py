"""Finding benchmark passages in training documents.

All benchmark items go into one suffix automaton over their words. Each
document then streams through it, word by word, and the automaton gives the
length of the longest benchmark passage that ends at each word. Where it
reaches the window length, the window and the items that hold it are known.

Texts without words, null ones among them, match nothing; an item without
words is never found. Repeated items count once, an item without an id as
the id ''. Rows are judged one by one, so repeated documents do no harm.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import as_bytes, as_text, stored

#: Letters in lower case, digits and all bytes of non-ASCII characters make words; the rest separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Words in one automaton, some 60 MB in each Python worker. Larger benchmarks take several passes.
AUTOMATON_WORDS = 100_000

RESULT = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>,rest:string>"
RESULT_ARROW = pa.struct([("n_words", pa.int64()),
                          ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                          ("items", pa.list_(pa.string())), ("rest", pa.string())])


def words_of(raw: bytes) -> list[bytes]:
    return raw.translate(WORD_BYTES).split()


class PassageAutomaton:
    """A generalised suffix automaton of word sequences that knows which items hold each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.holders: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        items = list(items)
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.step[state][word]
                if at >= window:
                    self.holders[self._suffix(state, window)].add(item)
            if 0 < len(words) < window:
                self.short[self._suffix(state, len(words))].append((len(words), item))
        #: For each state, the nearest one on its suffix path where a short item ends.
        self.ends = [-1] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.short else self.ends[self.link[state]]

    def _new(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _clone(self, source: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter passages that reach it from ``source`` and its suffixes."""
        copy = self._new(self.length[source] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.step[source].get(word) == target:
            self.step[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.step[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return state

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a passage that led to ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """Each occurrence of a window: its first word, the word after it, and the items that hold it."""
        step, link, length, window, ends = self.step, self.link, self.length, self.window, self.ends
        state = matched = 0
        for at, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                yield at - window, at, self.holders[self._suffix(state, window)]
            end = ends[state]
            while end > 0:
                for size, item in self.short[end]:
                    if size <= matched:
                        yield at - size, at, (item,)
                end = ends[link[end]]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut(raw: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """The text without the given word spans; what separates them from their neighbours stays."""
    places = [word.span() for word in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]])


def _matcher(automaton: PassageAutomaton, rest: bool):
    """Spark may run a function again for every filter and column that uses its result; this one runs once."""

    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for raw, known in zip(as_bytes(texts), earlier.to_pylist()):
            words = words_of(raw)
            spans = [(s["start"], s["end"]) for s in known["spans"]] if known else []
            items = set(known["items"]) if known else set()
            for start, end, holders in automaton.matches(words):
                spans.append((start, end))
                items.update(holders)
            spans = merged(spans)
            out.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted(items),
                        "rest": as_text(cut(raw, spans)) if rest and spans else None})
        return pa.array(out, RESULT_ARROW)

    return F.arrow_udf(match, RESULT).asNondeterministic()


def _parts(items: Iterator) -> Iterator[list[tuple[str, list[bytes]]]]:
    part, size = [], 0
    for item, text in items:
        words = words_of((text or "").encode())
        part.append((item or "", words))
        size += len(words)
        if size >= AUTOMATON_WORDS:
            yield part
            part, size = [], 0
    yield part


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", window: int = 13, result: str = "benchmark_match", rest: bool = False) -> DataFrame:
    """Adds a column with each document's word count, matched word spans and matched items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. An existing column of the result's name is replaced.
    A benchmark over AUTOMATON_WORDS words is matched part by part. With
    ``rest``, texts with matches come without them in the result's field rest.
    """
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).toLocalIterator()
    matched, first = docs.withColumn(result, F.lit(None).cast(RESULT)), True
    for part in _parts(items):
        if not first:
            matched = stored(matched, "benchmark-part")
        matched, first = matched.withColumn(result, _matcher(PassageAutomaton(part, window), rest)(text_col, result)), False
    return matched


def hit_words(match: Column) -> Column:
    """How many of the document's words lie in a matched span."""
    return F.aggregate(match["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_matches(text: Column, match: Column) -> Column:
    """The text without its matched spans; one without matches stays as it is. Needs matches found with ``rest``."""
    return F.coalesce(match["rest"], text)


def is_contaminated(match: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` is matched."""
    hits = hit_words(match)
    return (hits > 0) & (share * hits >= match["n_words"])
