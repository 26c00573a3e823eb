"""Personal data found by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers. Further candidates (national phone numbers,
identity numbers, names after a title or from a list of names) are uncertain, and no labels exist for
them. Several simple labelers vote on every candidate, the certain ones
included. Expectation-maximisation over the counts of all vote patterns
estimates how reliable each labeler is and how likely each pattern means
personal data; a logistic classifier trained on these estimates then decides
on the uncertain candidates from votes, kind and length.

The corpus is read once. What training needs is the number of candidates with
each combination of features, a table whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.names import GIVEN_NAMES, SURNAMES
from sitecensus.llm.spans import SPANS, SPANS_SQL, Span, count_kind, joined, of_kinds
from sitecensus.llm.tables import read_table, whole_text, written

CERTAIN = ("email", "ip", "card", "phone")
UNCERTAIN = ("local_phone", "id_number", "person")
KINDS = (*CERTAIN, *UNCERTAIN)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts: the later digits of a run meet the same text after it.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")
_ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_PERSON = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\b\.?\x20(?:[A-Z][a-z]{1,20}\x20?){1,3}", re.ASCII)

#: A capitalised word and, looked ahead at, the next one, so that every such pair is seen.
_NAME = re.compile(r"(?<![\w-])([A-Z][^\W\d_]+)(?=((?:\x20[A-Z]\.)?\x20([^\W\d_a-z][^\W\d_]+)))")

#: Words that introduce personal data, and words that introduce other numbers.
CONTACT_WORDS = re.compile(
    r"\b(?:phone|telephone|tel|mobile|cell|call|fax|contact|name|ssn|social security|passport|patient|born|resident)\b", re.I
)
OTHER_WORDS = re.compile(r"\b(?:isbn|issn|version|page|pages|part|order|invoice|total|price|serial|model|chapter|figure)\b", re.I)
BEFORE, AFTER, NEAR = 40, 20, 100


def _emails(text: str) -> list[Span]:
    """Addresses from each @ outwards, which takes time in proportion to the text whatever it holds."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    return found


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def certain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind as listed and then by start."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def listed_names(text: str) -> list[tuple[int, int, bool]]:
    """(start, end, both parts are listed) of names with a listed given name or surname, in order and apart."""
    found = []
    for m in _NAME.finditer(text):
        given, surname = m[1] in GIVEN_NAMES, m[3] in SURNAMES
        if given or surname:
            name = (m.start(), m.end(2), given and surname)
            if not found or found[-1][1] <= name[0]:
                found.append(name)
            elif name[2] and not found[-1][2]:
                found[-1] = name
    return found


def candidates(text: str) -> list[tuple[Span, str]]:
    """Every span with its features: kind, votes and length class.

    The votes are 1 (personal), 0 (not) or - (no opinion) of: the form, words
    that introduce personal data (or follow a name), words that introduce other
    numbers, certain personal data nearby, and a listed full name in the
    candidate or shortly before it.
    """
    certain = certain_spans(text)
    taken = sorted((s, e) for _, s, e in certain)
    starts = [s for s, _ in taken]

    def free(start: int, end: int) -> bool:
        i = bisect_left(starts, end)
        return not (i and taken[i - 1][1] > start)

    maybe = [
        (kind, *m.span())
        for kind, pattern in (("local_phone", _LOCAL_PHONE), ("id_number", _ID_NUMBER), ("person", _PERSON))
        for m in pattern.finditer(text)
        if free(*m.span())
    ]
    names = listed_names(text)
    titled = [(s, e) for kind, s, e in maybe if kind == "person"]
    begins = [s for s, _ in titled]
    for start, end, _ in names:
        i = bisect_left(begins, end)
        if free(start, end) and not (i and titled[i - 1][1] > start):
            maybe.append(("person", start, end))
    full = [(s, e) for s, e, both in names if both]
    full_starts = [s for s, _ in full]
    out = []
    for span in (*certain, *maybe):
        kind, start, end = span
        before = text[max(0, start - BEFORE) : start]
        after = text[end : end + AFTER] if kind == "person" else ""
        named = bisect_left(full_starts, end)
        i = bisect_left(starts, start - NEAR)
        near = any(s != start for s in starts[i : i + 2] if s < end + NEAR)
        votes = (
            "1" if kind in CERTAIN or kind == "id_number" else "-",
            "1" if CONTACT_WORDS.search(before) or CONTACT_WORDS.search(after) else "-",
            "0" if OTHER_WORDS.search(before) else "-",
            "1" if near else "0",
            "1" if named and full[named - 1][1] > start - BEFORE else "-",
        )
        out.append((span, f"{kind} {''.join(votes)} {min((end - start) // 8, 4)}"))
    return out


def estimate_votes(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern means personal data, by expectation-maximisation.

    Each labeler has a chance to vote 1, 0 or nothing for personal data, and
    another set of chances for the rest. The first guess is the share of 1
    among the votes cast; counts are smoothed so that no chance is 0.
    """
    cast = np.array([["10-".index(v) for v in p] for p in votes])
    ones, zeros = (cast == 0).sum(1), (cast == 1).sum(1)
    belief = (ones + 0.5) / (ones + zeros + 1)
    for _ in range(rounds):
        odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)) * np.ones(len(votes))
        for k in range(cast.shape[1]):
            yes = np.bincount(cast[:, k], counts * belief, 3) + 1
            no = np.bincount(cast[:, k], counts * (1 - belief), 3) + 1
            odds += np.log(yes / yes.sum() / (no / no.sum()))[cast[:, k]]
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def accepted_features(features: list[str], counts: np.ndarray, steps: int = 400) -> list[str]:
    """The feature combinations that the trained classifier takes for personal data."""
    if not features:
        return []
    parts = [f.split(" ") for f in features]
    patterns = sorted({v for _, v, _ in parts})
    place = np.array([patterns.index(v) for _, v, _ in parts])
    belief = estimate_votes(patterns, np.bincount(place, counts))[place]
    names = sorted({x for k, v, n in parts for x in (f"kind {k}", f"length {n}", *(f"{i} {c}" for i, c in enumerate(v)))})
    rows = np.array([[x in {f"kind {k}", f"length {n}", *(f"{i} {c}" for i, c in enumerate(v))} for x in names] for k, v, n in parts], float)
    weights, share = np.zeros(len(names)), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-rows @ weights))
        weights -= 2.0 * (rows.T @ (share * (guess - belief)) + 1e-4 * weights)
    return [f for f, p in zip(features, rows @ weights, strict=True) if p > 0]


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document, by kind as listed in ``KINDS`` and then by start.

    Certain spans always stay. Null, empty and clean texts have an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(candidates(t.as_py()), key=lambda x: (KINDS.index(x[0][0]), x[0][1])) for t in batch.column(1)]
            spans = [[{"kind": k, "start": s, "end": e} for (k, s, e), _ in row] for row in found]
            features = pa.array([[f for _, f in row] for row in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS), features], ["doc_id", "spans", "features"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    scanned = written(texts.mapInArrow(scan, f"doc_id long, spans {SPANS_SQL}, features array<string>"), "personal_candidates")
    counts = scanned.select(F.explode("features").alias("f")).groupBy("f").agg(F.count(F.lit(1)).alias("n")).orderBy("f").toPandas()
    accepted = accepted_features(counts["f"].tolist(), counts["n"].to_numpy(float))
    decided = F.transform(
        F.arrays_zip("spans", "features"),
        lambda x: F.when(x["spans"]["kind"].isin(*CERTAIN) | x["features"].isin(*accepted), x["spans"]),
    )
    return scanned.select("doc_id", F.filter(decided, lambda x: x.isNotNull()).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    return personal_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(joined(of_kinds("spans", *CERTAIN)), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
