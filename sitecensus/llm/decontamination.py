"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item. A document is
streamed through it word by word; the state tells the longest run ending at
the present word that also occurs in some item, so one pass finds all shared
windows whatever their length.

Spark writes the benchmark to the shared work folder in parts of bounded size.
Tasks read these files themselves and hold the automaton of one part at a time,
past which they stream a block of documents; what all parts found in a document
is put together before anything is decided. A benchmark suite usually fits in
one part, which a task builds once. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.tables import DOCUMENT_COLUMNS, read_table, whole_text, written

WINDOW = 10
MAX_COVERAGE = 0.5
#: Text of the benchmark in one automaton, about; an item is never parted.
PART_BYTES = 4 << 20
#: Text that a task holds while the automata of several parts pass by.
BLOCK_BYTES = 64 << 20

#: Words in UTF-8: runs of digits, letters and non-ASCII characters, after lower-casing A-Z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class Automaton:
    """All word runs of a set of items, with the items that hold each window.

    An item's windows are its runs of ``window`` words; an item of fewer
    words, but not none, is one window. State 0 is the empty run. ``size`` is
    the longest run of a state, ``parent`` the state of its longest proper
    suffix that occurs elsewhere too.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.after: list[dict[bytes, int]] = [{}]
        self.size, self.parent = [0], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: Items by the state that holds a full window.
        self.holders: dict[int, set[str | None]] = {}
        #: (words, item) of each short item, by its state.
        short: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.after[state][word]
                if i >= window:
                    self.holders.setdefault(self.window_state(state), set()).add(item)
            if 0 < len(words) < window:
                short.setdefault(state, []).append((len(words), item))
        #: Short items that end wherever a run of the state ends.
        self.short: list[tuple[tuple[int, str | None], ...]] = [()] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.short[state] = (*short.get(state, ()), *self.short[self.parent[state]])

    def _add(self, after: dict[bytes, int], size: int, parent: int) -> int:
        self.after.append(after)
        self.size.append(size)
        self.parent.append(parent)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the run of ``state`` plus ``word`` exactly, parted from ``target`` if that also holds longer runs."""
        if self.size[target] == self.size[state] + 1:
            return target
        exact = self._add(dict(self.after[target]), self.size[state] + 1, self.parent[target])
        self.parent[target] = exact
        while self.after[state].get(word) == target:
            self.after[state][word] = exact
            if not state:
                break
            state = self.parent[state]
        return exact

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.after[last]:
            return self._split(last, word, self.after[last][word])
        new = self._add({}, self.size[last] + 1, 0)
        state = last
        while word not in self.after[state]:
            self.after[state][word] = new
            if not state:
                return new
            state = self.parent[state]
        self.parent[new] = self._split(state, word, self.after[state][word])
        return new

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run at least that long."""
        while self.size[self.parent[state]] >= self.window:
            state = self.parent[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """(word ranges covered by item windows, in order and apart; items with a window in the text)."""
        after, size, parent, short, window = self.after, self.size, self.parent, self.short, self.window
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()

        def cover(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        state = length = 0
        for i, word in enumerate(words, 1):
            nxt = after[state].get(word)
            while nxt is None and state:
                state = parent[state]
                length = size[state]
                nxt = after[state].get(word)
            if nxt is None:
                continue
            state = nxt
            length += 1
            if length >= window:
                cover(i - length, i)
                items |= self.holders[self.window_state(state)]
            for n, item in short[state]:
                if n <= length:
                    cover(i - n, i)
                    items.add(item)
        return spans, items


def write_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[str]:
    """Write the items' (id as text, text) to the shared folder, about ``part_bytes`` a file, and name the files."""
    items = benchmark.select(F.col("item_id").cast("string"), whole_text().alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return written(items.repartition(size // part_bytes + 1), "benchmark_parts").inputFiles()


def read_automaton(file: str) -> Automaton:
    """The automaton of one written part."""
    files, path = pa.fs.FileSystem.from_uri(file)
    part = pq.read_table(path, filesystem=files)
    return Automaton([(item, words_of(text.encode())) for item, text in zip(*(c.to_pylist() for c in part.columns), strict=True)])


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches, as many as it takes to reach ``block_bytes``."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


Leaks = tuple[int, list[tuple[int, int]], set[str | None]]


def search_batches(batches: Iterator[pa.RecordBatch], files: list[str]) -> Iterator[tuple[pa.RecordBatch, list[Leaks]]]:
    """Each batch with (number of words, spans, items) of every ``text`` in it, over all parts of the benchmark."""
    only = read_automaton(files[0]) if len(files) == 1 else None
    for block in _blocks(batches, 0 if only else BLOCK_BYTES):
        found: list[list[Leaks]] = [[(0, [], set())] * len(batch) for batch in block]
        for file in files:
            automaton = only or read_automaton(file)
            for batch, leaks in zip(block, found, strict=True):
                for i, text in enumerate(batch.column("text")):
                    words = words_of((text.as_py() or "").encode())
                    spans, items = automaton.find(words)
                    leaks[i] = (len(words), joined_spans(leaks[i][1] + spans), leaks[i][2] | items)
        yield from zip(block, found, strict=True)


def find_leaks(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, n_words, spans, items): what each document shares with the benchmark, one row per input row.

    ``spans`` are the word ranges (start, end exclusive) hit by item windows,
    ``items`` the sorted ids, as text, of the items they come from. Null texts
    have no words; items without words are ignored; items that share an id
    count as one. Passages of an item without id are hit like others, but no
    item is named for them. An empty benchmark finds nothing.
    """
    files = write_parts(benchmark, part_bytes)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    types = {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaks in search_batches(batches, files):
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": [n for n, _, _ in leaks],
                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in leaks],
                "items": [sorted(items - {None}) for _, _, items in leaks],
            }
            yield pa.RecordBatch.from_pydict(columns, pa.schema(types))

    schema = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def hit_words():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE, part_bytes: int = PART_BYTES
) -> DataFrame:
    """A document table without benchmark passages.

    The text of every hit span is cut out, from its first word to its last. A
    document with more than ``max_coverage`` of its words in such spans is
    dropped. Other documents stay as they are, whatever their id.
    """
    files = write_parts(benchmark, part_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, leaks in search_batches(batches, files):
            texts, sizes = batch.column("text").to_pylist(), batch.column("n_chars").to_pylist()
            keep = [sum(b - a for a, b in spans) <= max_coverage * n for n, spans, _ in leaks]
            for i, (_, spans, _) in enumerate(leaks):
                if spans and keep[i]:
                    texts[i] = cut_words(texts[i], spans)
                    sizes[i] = len(texts[i])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"text": pa.array(texts, batch.schema.field("text").type), "n_chars": pa.array(sizes, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(keep, pa.bool_()))

    rows = docs.select(*DOCUMENT_COLUMNS).withColumn("n_chars", F.col("n_chars").cast("long"))
    return rows.mapInArrow(clean, rows.schema)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words."""
    data = text.encode()
    at = [m.span() for m in WORD.finditer(data.lower())]
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done : at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, data[done:]]).decode()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows and from which items."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
