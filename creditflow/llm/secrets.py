"""Search for credentials in texts through a trigram index.

From each rule's pattern follows a Boolean query over trigrams that every
match must hold. Each block of texts is indexed once for all trigrams the rules
ask for; the intersected postings give the texts in which a rule is run. A rule
without such trigrams (any long hexadecimal number) is run in every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from creditflow.llm.pieces import blocks

# Most strings that one part of a pattern is spelled out into.
SPELLINGS = 64
BLOCK_BYTES = 4_000_000
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# A private key: its first line, header lines, base64 lines, and its last line if
# nothing else stands before it. Base64 comes in long runs, or in short ones that
# fill their line. Lines may be indented, quoted, or parted by a written-out \n.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:\s*+(?:\\[nr])*+[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[^\n\\]*+)*+"
    r"""(?:(?:\\[nrt]|[\s"'>|#*,-])*?"""
    r"""(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=["',]*(?:\\[nr]|[\x20\t]*(?:[\r\n]|\Z)|-----END))))*+"""
    r"""(?:(?:\\[nrt]|[\s"'>|#*,-])*?-----END [A-Z ]*PRIVATE KEY-----)?"""
)
# Public formats of keys that announce themselves.
KEY_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + KEY_RULES


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.lower().encode()
    return frozenset(raw[i:i + 3] for i in range(len(raw) - 2))


def _spellings(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    kind, value = item
    if kind is sre.LITERAL:
        return {chr(value)}
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is sre.SUBPATTERN:
        return _all_spellings(value[-1])
    if kind is sre.BRANCH:
        found = [_all_spellings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is sre.MAX_REPEAT and value[1] <= 3:
        one = _all_spellings(value[2])
        if one is not None and len(one) ** value[1] <= SPELLINGS:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return None


def _all_spellings(items: list[tuple]) -> set[str] | None:
    out = {""}
    for item in items:
        found = _spellings(item)
        if found is None or len(found) * len(out) > SPELLINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Conditions on the trigrams of a lower-cased text that every match fulfils.

    Each condition is a set of alternatives: all trigrams of one of them must
    occur. No condition at all means that the pattern has no mandatory trigram.
    """
    query: list[set[frozenset[bytes]]] = []

    def close(strings: set[str]) -> None:
        options = {_trigrams(s) for s in strings}
        if all(options):
            query.append({o for o in options if not any(other < o for other in options)})

    def walk(items: list[tuple]) -> None:
        strings = {""}
        for item in items:
            found = _spellings(item)
            if found is not None and len(found) * len(strings) <= SPELLINGS:
                strings = {a + b for a in strings for b in found}
                continue
            close(strings)
            strings = found or {""}
            if found is None and item[0] is sre.SUBPATTERN:
                walk(item[1][-1])
            elif found is None and item[0] is sre.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        close(strings)

    walk(_parser.parse(pattern))
    return query


def index_texts(texts: list[bytes], trigrams: list[bytes]) -> dict[bytes, np.ndarray]:
    """Ascending numbers of the lower-cased texts that hold each trigram."""
    flat = np.frombuffer(b"\n\n".join(texts) + b"\n\n", np.uint8).astype(np.uint32)
    code = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
    number = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint32)
    number[[int.from_bytes(t) for t in trigrams]] = np.arange(1, len(trigrams) + 1)
    found = number[code]
    at = np.flatnonzero(found)
    text = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at, side="right")
    pairs = np.unique(found[at].astype(np.int64) * len(texts) + text)
    which, text = np.divmod(pairs, max(len(texts), 1))
    ends = np.searchsorted(which, np.arange(1, len(trigrams) + 2))
    return {t: text[ends[i]:ends[i + 1]] for i, t in enumerate(trigrams)}


def candidates(query: list[set[frozenset[bytes]]], postings: dict[bytes, np.ndarray], count: int) -> np.ndarray:
    """Numbers of the texts that fulfil a trigram query."""
    left = np.arange(count)
    for condition in query:
        options = []
        for option in condition:
            texts = left
            for trigram in sorted(option, key=lambda t: len(postings[t])):
                texts = texts[np.isin(texts, postings[trigram], assume_unique=True)]
            options.append(texts)
        left = np.unique(np.concatenate(options))
    return left


def find_spans(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """(start, rule number, end) of every secret of each text, in order."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for condition in query for option in condition for t in option})
    postings = index_texts([t.encode("utf-8", "replace").lower() for t in texts], wanted)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in candidates(query, postings, len(texts)):
            found[i] += [(m.start(), number, m.end()) for m in search(texts[i])
                         if len(m[rule.group]) >= rule.least]
    return [sorted(spans) for spans in found]


def masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by `mask`."""
    out, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def scan_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets",
                 rules: tuple[Rule, ...] = RULES, mask: str | None = None) -> DataFrame:
    """Add the column `secrets`: kind, start and end (exclusive) of every secret.

    Positions count code points. Spans are ordered by start, then by the order
    of the rules; those of one kind never overlap. Null and empty texts have
    none. A column called `secrets` is replaced; all others stay. With `mask`
    the secrets in `text` are replaced by it.
    """
    df = df.drop(secrets)
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(at).cast(pa.binary()).fill_null(b"").to_pandas().str.len().to_numpy()
            for start, end in blocks(sizes, BLOCK_BYTES):
                part = batch.slice(start, end - start)
                texts = part.column(at).to_pylist()
                found = find_spans([t or "" for t in texts], rules)
                rows = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in spans] for spans in found]
                columns = part.columns
                if mask is not None:
                    columns[at] = pa.array([masked(t, spans, mask) if spans else t
                                            for t, spans in zip(texts, found, strict=True)], pa.string())
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], [*part.schema.names, secrets])

    return df.mapInArrow(run, StructType([*df.schema.fields]).add(secrets, SPANS))
