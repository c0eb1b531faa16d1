"""Finding and masking credentials in text.

Three patterns find named values (``password = ...``), access keys and long hexadecimal runs.
Secrets without such a form are found by their randomness: a window slides over each unbroken
string of a text, and a window whose characters have a high Shannon entropy for their class
(hexadecimal, alphanumeric or base 64) is marked. Character counts are updated as the window
moves. An allow-list keeps well-known harmless strings out of this last step.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes, narrowest first, with the least entropy in bits of a random window.
CLASSES = ((re.compile(r"[0-9a-fA-F-]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.7),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
# Harmless stretches: UUIDs, alphabets and digit runs, placeholders. What is left around them is still tested.
ALLOWED = re.compile(r"(?<![0-9a-f])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])"
                     r"|0123456789|abcdefghij|example|placeholder|x{4,}", re.IGNORECASE | re.ASCII)
# A file path may hold a key, and a key may look like a path, so only its word-like parts are harmless.
PATH = re.compile(r"/?([A-Za-z0-9_-]+/)+[A-Za-z0-9_-]*")
# Atomic groups: a long part that fails at its end is not tried again in other ways.
_word = r"(?>(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+|[A-Za-z]?[0-9]++|[A-Za-z])"
WORDS = re.compile(rf"[_-]*+{_word}(?:[_-]++{_word})*+[_-]*+")
LEAST_WORD = 5            # characters; a shorter part between random ones belongs to them

_weight = [0.0] + [k * log2(k) for k in range(1, WINDOW + 1)]
_spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _unlike_words(path: str) -> list[tuple[int, str]]:
    """Start and text of the stretches of a path that are left between its word-like parts."""
    found, start, at, odd = [], 0, 0, False
    for part in path.split("/"):
        harmless = WORDS.fullmatch(part) or ALLOWED.fullmatch(part)
        if harmless and len(part) >= LEAST_WORD:
            if odd:
                found.append((start, path[start:at - 1]))
            start, odd = at + len(part) + 1, False
        elif part and not harmless:
            odd = True
        at += len(part) + 1
    return found + [(start, path[start:])] if odd else found


def _around_allowed(string: str) -> list[tuple[int, str]]:
    """Start and text of the stretches of ``string`` that the allow-list leaves."""
    found, at = [], 0
    for m in ALLOWED.finditer(string):
        found.append((at, string[at:m.start()]))
        at = m.end()
    return found + [(at, string[at:])]


def random_spans(string: str) -> list[tuple[int, int]]:
    """Stretches of ``string`` covered by windows of high entropy, without its harmless parts.

    Letters alone count as random only if they don't read as words, such as those of an
    identifier in mixed case. Random letters of one case can't be told from a word.
    """
    parts = _unlike_words(string) if PATH.fullmatch(string) else [(0, string)]
    return [(first + at + a, first + at + b) for first, part in parts for at, rest in _around_allowed(part)
            for a, b in _random_windows(rest)]


def _random_windows(string: str) -> list[tuple[int, int]]:
    if len(string) < WINDOW or not any(c.isalpha() for c in string):
        return []
    if not any(c.isdigit() for c in string) and all(WORDS.fullmatch(w) for w in re.split("[+/=]+", string) if w):
        return []
    least = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
    counts = dict.fromkeys(string, 0)
    total, found = 0.0, []          # total: the sum of n * log2(n) over the window's counts
    for at, char in enumerate(string):
        counts[char] += 1
        total += _weight[counts[char]] - _weight[counts[char] - 1]
        start = at + 1 - WINDOW
        if start < 0:
            continue
        if log2(WINDOW) - total / WINDOW >= least:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
        gone = string[start]
        total -= _weight[counts[gone]] - _weight[counts[gone] - 1]
        counts[gone] -= 1
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every secret, by start and kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        spans += [("entropy", m.start() + a, m.start() + b) for a, b in random_spans(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column | str) -> Column:
    """The secrets of each text as an array of (kind, start, end); empty for null and clean texts."""
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")]
                         for t in texts], _spans)
    return find(text)


def mask_secrets(text: Column | str, mask: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mask``; overlapping secrets get one mask."""
    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            parts, at = [], 0
            for _, start, end in secret_spans(text or ""):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())
    return hide(text)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans, and a digest of pattern spans."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return (documents(spark, data_dir).select("doc_id", find_secrets("text").alias("found"))
            .select("doc_id", *map(count, KINDS[:3]),
                    F.sha2(written(F.filter("found", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
                    written(F.col("found")).alias("spans")))
