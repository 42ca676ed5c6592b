"""Finding and removing benchmark passages in documents, with a generalised suffix automaton.

The automaton holds every run of words of the test items. Streaming a document's words through it
gives, at each word, the longest run ending there that some item contains; where that run is as
long as a window, the window's words are hit and the automaton's state names the items.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import and_whole, in_slices, stored, with_text
from .words import ALPHANUMERIC, LOWER, find_words, hash_words, shingles

_HITS = "hits array<int>, items array<string>, longest_match int"


class SuffixAutomaton:
    """All runs of words of several items; a run of ``window`` words, or a whole shorter item, is a window."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = {}  # of the states that stand for windows
        self.short: dict[int, tuple[int, set[str]]] = {}  # a short item's length and names, by its state

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _divide(self, state: int, word: int) -> int:
        """The state that holds exactly the run of ``state`` and ``word``, split off a longer one if need be."""
        found = self.next[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(self.length[state] + 1, self.link[found], dict(self.next[found]))
        self.link[found] = copy
        while state != -1 and self.next[state].get(word) == found:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._divide(last, word)
                continue
            new, at = self._state(self.length[last] + 1, 0, {}), last
            while at != -1 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at != -1:
                self.link[new] = self._divide(at, word)
            last = new

    def name(self, words: list[int], item: str | None) -> None:
        """Tell the states of an item's windows its name; call it when all items are added."""
        names = set() if item is None else {item}
        if 0 < len(words) < self.window:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.short.setdefault(state, (len(words), set()))[1].update(names)
        else:
            for end, state, _ in self.matches(words):
                if end >= self.window - 1:
                    self.items.setdefault(self._window_state(state), set()).update(names)

    def finish(self) -> None:
        """Let each state know the nearest state on its way to the root that ends a short item."""
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word the state and length of the longest run ending there that an item contains."""
        state = length = 0
        for i, word in enumerate(words):
            while word not in self.next[state] and state:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield i, state, length

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str], int]]:
        """Windows that occur in ``words``: first and last word, the items' names and the longest match there."""
        for i, state, length in self.matches(words):
            if length >= self.window:
                yield i - self.window + 1, i, self.items[self._window_state(state)], length
            at = self.nearest[state]
            while at > 0:
                size, names = self.short[at]
                if size <= length:
                    yield i - size + 1, i, names, length
                at = self.nearest[self.link[at]]


class Matcher:
    """An automaton for one block of items, and the word pairs that decide where it has to look."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.automaton = SuffixAutomaton(window)
        for _, words in items:
            self.automaton.add(words.tolist())
        for item, words in items:
            self.automaton.name(words.tolist(), item)
        self.automaton.finish()
        self.least = min([window, *(len(w) for _, w in items if len(w))])
        self.size = min(self.least, 2)
        every = np.concatenate([w for _, w in items] or [np.zeros(0, np.uint64)])
        firsts = np.concatenate([[0], np.cumsum([len(w) for _, w in items])]).astype(np.int64)
        self.known = np.unique(shingles(every, firsts, self.size)[0])
        self.top = np.zeros(1 << 20, dtype=bool)
        self.top[self.known >> np.uint64(44)] = True

    def runs(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, first and last word (exclusive) of runs whose neighbouring words all stand together in some item."""
        if not len(self.known) or not len(words):
            return
        pairs, begin = shingles(words, firsts, self.size)
        seen = np.flatnonzero(self.top[pairs >> np.uint64(44)])
        seen = seen[self.known[np.minimum(np.searchsorted(self.known, pairs[seen]), len(self.known) - 1)] == pairs[seen]]
        text = np.searchsorted(begin, seen, "right") - 1
        cuts = np.flatnonzero((np.diff(seen) != 1) | (np.diff(text) != 0)) + 1
        for a, b in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(seen)]])):
            if b - a + self.size - 1 >= self.least:
                first = int(seen[a] - begin[text[a]])
                yield int(text[a]), first, min(first + int(b - a) + self.size - 1, int(firsts[text[a] + 1] - firsts[text[a]]))


_MATCHERS: dict[str, Matcher] = {}


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The test items as hashed words, in blocks of about ``block_words``."""
    block, held = [], 0
    for item, text in items.toLocalIterator():
        if held >= block_words:
            yield block
            block, held = [], 0
        words = hash_words(pa.array([text], pa.string()), ALPHANUMERIC)[0]
        block.append((item, words))
        held += len(words)
    yield block


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                  block_words: int = 500_000, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", whole: bool = False) -> DataFrame:
    """Find windows of test items in documents and cut them out.

    Texts are compared as lower-case words of letters, digits and characters beyond ASCII. A window
    is ``window`` consecutive words of an item, or a whole item that is shorter. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window), ``items`` (names of the
    items found, in string order), ``longest_match`` (words; 0 without a hit), ``excluded`` (more
    than ``max_coverage`` of the words are hit) and ``clean_text``: the text without its hit
    passages, or NULL where nothing was hit. A NULL text has no words. Items without a name are
    searched but not listed; rows that share an id are searched each on its own. With ``whole`` each
    row also has its ``text`` and, as struct ``source``, its other columns; without, those are not read.

    The items are the small side: blocks of ``block_words`` are sent to the workers (about 500 bytes of
    memory a word). All blocks but the last are searched when this function is called, each in a job
    of its own that writes only its hits, so a task never holds more than one block and any number of
    items can be searched for.
    """
    named = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string"))
    rows = with_text(docs, doc_id, text, whole)
    own = rows.columns
    blocks = _item_blocks(named, block_words)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        rows = rows.select("*", *_no_hits())
    else:
        # Ids can be NULL or repeated; the number of a written row stays the same in every job.
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "searched")
        found = []
        while following is not None:
            sent = docs.sparkSession.sparkContext.broadcast(block)
            hits = rows.select("row", "text", *_no_hits()).mapInArrow(_search(sent, window), f"row long, {_HITS}")
            found.append(stored(hits.where("size(hits) > 0"), "hits"))
            sent.unpersist()
            block, following = following, next(blocks, None)
        every = reduce(DataFrame.unionByName, found).groupBy("row").agg(
            *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")),
            F.max("longest_match").alias("longest_match"))
        rows = rows.join(every, "row", "left").select(
            *own, *(F.coalesce(c, none).alias(c) for c, none in zip(("hits", "items", "longest_match"), _no_hits())))
    sent = docs.sparkSession.sparkContext.broadcast(block)
    schema = and_whole(f"doc_id long, {_HITS}, n_words long, clean_text string", rows)
    return rows.mapInArrow(_search(sent, window, clean=True), schema).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "longest_match",
        (F.size("hits") > max_coverage * F.col("n_words")).alias("excluded"), "clean_text",
        *own[1:] * whole)


def _no_hits() -> list[Column]:
    return [F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
            F.lit(0).alias("longest_match")]


def _search(block, window: int, clean: bool = False):
    """One pass over the documents with one block of items; adds to the hits that the rows bring along.

    With ``clean`` it also counts each text's words, cuts all hits out and returns rows that came whole as such.
    """
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _MATCHERS:
            _MATCHERS.clear()
            _MATCHERS[key] = Matcher(block.value, window)
        matcher = _MATCHERS[key]
        for batch in in_slices(batches):
            words, firsts = hash_words(batch.column("text"), ALPHANUMERIC)
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "source")}
            changed: dict[int, tuple[set[int], set[str], int]] = {}
            for row, a, b in matcher.runs(words, firsts):
                for first, last, names, length in matcher.automaton.windows(words[firsts[row] + a: firsts[row] + b].tolist()):
                    if row not in changed:
                        changed[row] = (set(columns["hits"][row].as_py()), set(columns["items"][row].as_py()),
                                        columns["longest_match"][row].as_py())
                    hits, items, longest = changed[row]
                    hits.update(range(a + first, a + last + 1))
                    items.update(names)
                    changed[row] = hits, items, max(longest, length)
            if changed:
                for i, name in enumerate(("hits", "items", "longest_match")):
                    own = columns[name].to_pylist()
                    for row, found in changed.items():
                        own[row] = found[i] if i == 2 else sorted(found[i])
                    columns[name] = pa.array(own, columns[name].type)
            if clean:
                columns["n_words"] = pa.array(np.diff(firsts), pa.int64())
                texts: list[str | None] = [None] * batch.num_rows
                for row in np.flatnonzero(pc.list_value_length(columns["hits"]).to_numpy()).tolist():
                    texts[row] = without_words(batch.column("text")[row].as_py(), columns["hits"][row].as_py())
                columns["clean_text"] = pa.array(texts, pa.string())
                if "source" in batch.schema.names:
                    columns |= {n: batch.column(n) for n in ("text", "source")}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def without_words(text: str, hits: list[int]) -> str:
    """Cut runs of words, given by their numbers, out of a text, with what stands between them."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = find_words(LOWER[data], np.array([0, len(data)]), ALPHANUMERIC)
    raw, kept, at = data.tobytes(), [], 0
    runs = np.split(np.array(hits), np.flatnonzero(np.diff(hits) != 1) + 1)
    for run in runs:
        kept.append(raw[at: starts[run[0]]])
        at = int(ends[run[-1]])
    return b"".join([*kept, raw[at:]]).decode()
