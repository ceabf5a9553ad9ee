"""Credentials in texts, by fixed patterns and by learnt formats.

The patterns find assignments, access keys and long hexadecimal strings.
Their values are labelled examples from which the format of each kind is
inferred: a prefix tree of the examples is folded into a probabilistic
automaton by merging states whose outgoing frequencies don't differ
significantly. Every other token of every text that is no shorter than the
shortest example is then scored by its likelihood under these automata. It is
added where it is as likely as real examples are, and likelier than under an
automaton of ordinary words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.storage import written

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
# What other credentials are made of.
TOKEN = "[A-Za-z0-9+/_=-]"
HAS_DIGIT = re.compile("[0-9]")
KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 6
# Examples per kind, and ordinary words, that a format is learnt from, at most.
EXAMPLES = 300
# Confidence of the test that keeps two states apart.
ALPHA = 0.05
# Share of the examples that a candidate has to be at least as likely as.
LEAST_SHARE = 0.02
# Tokens remembered with their verdict in one Python worker before starting over.
REMEMBERED_TOKENS = 100_000
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the fixed patterns by start, then kind: kind, start, end, value."""
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    if HAS_DIGIT.search(text) or "AKIA" in text or len(text) >= 24:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(KINDS[kind], start, end, value) for start, kind, end, value in sorted(found)]


def token_pattern(shortest: int) -> re.Pattern:
    """Whole tokens of at least ``shortest`` characters."""
    return re.compile(f"(?<!{TOKEN}){TOKEN}{{{shortest},}}")


def _apart(token: re.Match, taken: list[tuple[str, int, int, str]]) -> bool:
    return all(token.end() <= start or end <= token.start() for _, start, end, _ in taken)


def _symbol(char: str) -> str:
    """Characters that formats treat alike."""
    if "0" <= char <= "9":
        return "0"
    if "a" <= char <= "f":
        return "a"
    return "z" if char.islower() else "A" if char.isupper() else char


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of example values."""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]
        for example in examples:
            state = 0
            for symbol in map(_symbol, example):
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                state = self.next[state][symbol]
            self.seen[state]["end"] += 1
        self._merge()
        scores = sorted(map(self.likelihood, examples))
        self.least = scores[int(LEAST_SHARE * len(scores))] if scores else math.inf

    def _merge(self) -> None:
        kept, fringe = [0], list(self.next[0].values())
        while fringe:
            state = fringe.pop(0)
            for other in kept:
                if self._alike(other, state):
                    self._fold(kept, other, state)
                    break
            else:
                kept.append(state)
            known = set(kept)
            fringe = list(dict.fromkeys(t for s in kept for t in self.next[s].values() if t not in known))

    def _alike(self, a: int, b: int) -> bool:
        """Hoeffding's bound on every symbol's frequency, here and further on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            if not n or not m:
                continue
            margin = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(symbol, 0) / n - self.seen[b].get(symbol, 0) / m) > margin:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a] and self.next[a][s] != a]
        return True

    def _fold(self, kept: list[int], into: int, state: int) -> None:
        """Redirects the edge to ``state`` and adds its subtree's counts to ``into``."""
        for source in kept:
            for symbol, target in self.next[source].items():
                if target == state:
                    self.next[source][symbol] = into
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            for symbol, count in self.seen[b].items():
                self.seen[a][symbol] += count
            for symbol, target in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def likelihood(self, value: str) -> float:
        """Mean log-probability of a value's characters and its end."""
        state, total = 0, 0.0
        for symbol in [*map(_symbol, value), "end"]:
            seen = self.seen[state]
            total += math.log((seen.get(symbol, 0) + 0.01) / (sum(seen.values()) + 0.1))
            if symbol != "end":
                if symbol not in self.next[state]:
                    return -math.inf
                state = self.next[state][symbol]
        return total / (len(value) + 1)


class LearntFormats:
    """The formats of credentials, told apart from the format of ordinary words."""

    def __init__(self, examples: dict[str, list[str]], words: list[str]):
        self.formats = [FormatAutomaton(values) for values in examples.values() if values]
        self.ordinary = FormatAutomaton(words)
        self.shortest = min((len(v) for values in examples.values() for v in values), default=SHORTEST_VALUE)
        self._fits: dict[str, bool] = {}

    def fits(self, token: str) -> bool:
        known = self._fits.get(token)
        if known is None:
            if len(self._fits) >= REMEMBERED_TOKENS:
                self._fits.clear()
            likely = [f.likelihood(token) for f in self.formats]
            known = self._fits[token] = any(x >= f.least for x, f in zip(likely, self.formats)) and (
                max(likely) > self.ordinary.likelihood(token))
        return known

    def spans(self, text: str, taken: list[tuple[str, int, int, str]], pattern: re.Pattern) -> list[tuple[str, int, int, str]]:
        """Tokens that fit a format and that no span in ``taken`` touches."""
        if not any(map(self.fits, set(pattern.findall(text)))):
            return []
        return [("format", m.start(), m.end(), m[0]) for m in pattern.finditer(text) if self.fits(m[0]) and _apart(m, taken)]


def learn_formats(docs: DataFrame) -> LearntFormats:
    """Formats from the values that the fixed patterns find in all of ``docs``.

    Each kind is learnt from at most ``EXAMPLES`` distinct values, those with the
    least hashes, and ordinary words likewise from the first other token of each text.
    """
    pattern = token_pattern(SHORTEST_VALUE)

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def examples(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = pattern_spans(text or "")
            word = next((m[0] for m in pattern.finditer(text or "") if _apart(m, spans)), None)
            rows.append([(kind, value) for kind, _, _, value in spans] + ([("word", word)] if word else []))
        return pd.Series(rows, dtype=object)

    values = docs.select(F.explode(examples("text")).alias("e")).select("e.*").distinct()
    values = written(values, "secret-examples")
    chosen = {kind: [r["value"] for r in values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
                     .limit(EXAMPLES).collect()] for kind in (*KINDS, "word")}
    return LearntFormats({kind: chosen[kind] for kind in KINDS}, chosen["word"])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its secrets: doc_id, pattern_spans and all_spans.

    Spans have kind, start, end (code points, end exclusive) and value, by
    start and then kind. all_spans adds kind ``format``: tokens that fit a
    learnt format. Null and empty texts have no spans; where no pattern
    matches anywhere, there is no format to learn and nothing is added.
    """
    learnt = learn_formats(docs)
    shared, pattern = SparkSession.active().sparkContext.broadcast(learnt), token_pattern(learnt.shortest)

    @F.pandas_udf(f"struct<pattern_spans: array<{SPAN}>, all_spans: array<{SPAN}>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = pattern_spans(text or "")
            more = shared.value.spans(text or "", base, pattern)
            # Added spans touch no other, so the order of kinds at one start stays.
            rows.append((base, sorted(base + more, key=lambda span: span[1]) if more else base))
        return pd.DataFrame(rows, columns=["pattern_spans", "all_spans"])

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by pattern, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.col("pattern_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("pattern_spans"), 256).alias("base_sha256"),
                        _listed("all_spans").alias("spans"))
