"""Text spans found by scanners, and their digests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.llm.tables import whole_text

#: (kind, start, end): code points of the text, end exclusive.
Span = tuple[str, int, int]

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_SQL = "array<struct<kind:string,start:int,end:int>>"


def scan_texts(docs: DataFrame, scan: Callable[[str], Iterable[Span]]) -> DataFrame:
    """(doc_id, spans) with what ``scan`` finds in each whole text, in its order; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in scan(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id long, spans {SPANS_SQL}")


def joined(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: str | Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: str | Column, kind: str) -> Column:
    return F.size(of_kinds(spans, kind)).cast("long")
