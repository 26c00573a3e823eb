"""Secret scanning with multipart credential linking.

Some secrets are certain from their form alone: assignments to a secret-like
name, cloud access keys and long hexadecimal strings. Weaker candidates, such
as a random-looking word or the value of a vaguer name, are common in harmless
text. They are reported only when a complementary part of the same credential,
an access key's identifier, an account name or an endpoint, stands within reach
in the same paragraph.
The parts are matched by an interval join over their sorted positions, so a
text with many candidates costs little more than its length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.spans import Span, count_kind, joined, of_kinds, scan_texts
from sitecensus.llm.tables import read_table

CERTAIN = ("assign", "access", "hex")
KINDS = (*CERTAIN, "weak_secret", "account", "endpoint")
REACH = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Names may follow an underscore, as in DB_USER.
_NAMED = re.compile(
    r"""(?<![A-Za-z0-9])(?:(?:pwd|pass|passphrase|credential|private_?key|secret_?(?:access_?)?key|auth)["']?\x20{0,4}[:=]\x20{0,4}["']?|bearer\x20)([^\s"',;]{6,})""",
    re.ASCII | re.IGNORECASE,
)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}", re.ASCII)
_ACCOUNT = re.compile(
    r"""(?<![A-Za-z0-9])(?:user(?:name|_?id)?|login|account|client_?id|access_?key_?id)["']?\x20{0,4}[:=]\x20{0,4}["']?([\w.@+-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
_ENDPOINT = re.compile(r"""(?<![A-Za-z0-9])(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?:host|server|endpoint)["']?\x20{0,4}[:=]\x20{0,4}["']?[\w.-]+(?::\d+)?)""", re.ASCII | re.IGNORECASE)
_BREAK = re.compile(r"\n\s*\n")


def _certain(text: str) -> list[Span]:
    found: list[Span] = []
    low = text.lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _entropy(word: str) -> float:
    """Bits per character."""
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values())


def _weak(text: str, known: list[Span]) -> list[Span]:
    """Secret-like values that no known span overlaps, each place once."""
    found = [m.span(1) for m in _NAMED.finditer(text)]
    found += [m.span() for m in _RANDOM.finditer(text) if _entropy(m[0]) >= 3.5]
    kept: list[Span] = []
    taken = sorted((s, e) for _, s, e in known)
    starts, ends = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    last = 0
    for start, end in sorted(found):
        i = bisect_left(starts, end)
        if start >= last and not (i and ends[i - 1] > start):
            kept.append(("weak_secret", start, end))
            last = end
    return kept


def _within_reach(spans: list[Span], others: list[Span], breaks: list[int], reach: int) -> list[Span]:
    """The ``spans`` with one of ``others`` (sorted, not overlapping) at most ``reach`` away in the same paragraph."""
    starts, ends = [s for _, s, _ in others], [e for _, _, e in others]
    kept = []
    for kind, start, end in spans:
        i = bisect_right(breaks, start)
        low = max(start - reach, breaks[i - 1] if i else 0)
        high = min(end + reach, breaks[i] if i < len(breaks) else end + reach)
        if bisect_left(starts, high) > bisect_right(ends, low):
            kept.append((kind, start, end))
    return kept


def find_secrets(text: str, reach: int = REACH) -> list[Span]:
    """All secret spans of a text, by start and then by kind as listed in ``KINDS``."""
    found = _certain(text)
    endpoints = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    # Long words within a link are part of its path, not secrets that it gives access to.
    if weak := _weak(text, found + endpoints):
        breaks = [m.start() for m in _BREAK.finditer(text)]
        accounts = [("account", *m.span()) for m in _ACCOUNT.finditer(text)]
        access = [x for x in found if x[0] == "access"]
        linked = {x for part in (access, accounts, endpoints) if part for x in _within_reach(weak, part, breaks, reach)}
        secrets = sorted(linked, key=lambda x: x[1])
        found += secrets
        for part in (accounts, endpoints):
            found += _within_reach(part, secrets, breaks, reach)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; null, empty and clean texts have an empty list."""
    return scan_texts(docs, find_secrets)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    return secret_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[count_kind("spans", kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(joined(of_kinds("spans", *CERTAIN)), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
