"""URL filtering with a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL ``.host/path`` and must match a prefix of it. All rules are packed
into one row of 64-bit words (one bit per pattern position, Shift-And), so one pass over the URL's bytes advances
every rule at once. In a glob, ``*`` stands for any run of bytes other than ``/``; a rule for a host and all its
subdomains is therefore ``*.host/path``.

Rows: a null URL, or one without ``://``, has an empty host and path and matches only rules that an empty URL
matches (none of the usual ones). Repeated rows are judged each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported when ``glob`` is the longest match; ``allow`` is its verdict."""

    name: str
    glob: str
    allow: bool


def site_rule(host: str, path: str, allow: bool) -> Rule:
    """A rule for ``host`` and all its subdomains, for paths that start with ``path``."""
    return Rule(f"{host}{path}", f"*.{host}{path}", allow)


class GlobAutomaton:
    """All globs as masks over one multiword bit row."""

    def __init__(self, globs: list[str]):
        loops: list[str] = []  # per state: what it may read without moving on
        letters: list[int] = []  # per state: the byte that leads into it; -1 for a start
        self.last = []
        starts = []
        for glob in globs:
            starts.append(len(letters))
            letters.append(-1)
            loops.append("")
            for byte in glob.encode():
                if byte == ord("*"):
                    loops[-1] = "*"
                else:
                    letters.append(byte)
                    loops.append("")
            self.last.append(len(letters) - 1)
        self.words = max(1, -(-len(letters) // 64))
        self.start = self._mask(starts)
        self.final = self._mask(self.last)
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        stay = self._mask([i for i, kind in enumerate(loops) if kind])
        for byte in range(256):
            self.enter[byte] = self._mask([i for i, letter in enumerate(letters) if letter == byte])
            if byte != ord("/"):
                self.stay[byte] = stay

    def _mask(self, bits: list[int]) -> np.ndarray:
        row = np.zeros(self.words, np.uint64)
        for bit in bits:
            row[bit // 64] |= np.uint64(1 << (bit % 64))
        return row

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """For each URL and glob, whether the glob matches a prefix of the URL."""
        sizes = np.array([len(u) for u in urls], np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        flat = np.frombuffer(b"".join(urls), np.uint8)
        seen = np.tile(self.start & self.final, (len(urls), 1))
        live = np.arange(len(urls))
        state = np.tile(self.start, (len(urls), 1))
        step = 0
        while True:
            keep = (sizes[live] > step) & state.any(axis=1)  # a URL whose states have all died needs no more bytes
            live, state = live[keep], state[keep]
            if not len(live):
                break
            byte = flat[begins[live] + step]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (moved & self.enter[byte]) | (state & self.stay[byte])
            seen[live] |= state & self.final
            step += 1
        bits = np.array(self.last)
        return (seen[:, bits // 64] >> (bits % 64).astype(np.uint64)) & np.uint64(1) == 1


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    part = lambda group: F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], default_globs: list[str], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The longest matching rule decides (its name goes to ``rule``). Without one, ``rule`` is null and the URL is
    blocked if any of ``default_globs`` matches, else allowed. Columns of these four names are replaced.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name))
    globs = [r.glob for r in ordered] + list(default_globs)

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        hit = GlobAutomaton(globs).matches([f".{h}{p}".encode() for h, p in zip(host, path)])
        named, other = hit[:, :len(ordered)], hit[:, len(ordered):]
        first = np.where(named.any(axis=1), named.argmax(axis=1), -1) if ordered else np.full(len(host), -1)
        return pd.DataFrame({
            "rule": [ordered[i].name if i >= 0 else None for i in first],
            "verdict": ["allow" if (ordered[i].allow if i >= 0 else not bad) else "block"
                        for i, bad in zip(first, other.any(axis=1))]})

    host, path = url_parts(F.col(url_col))
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*rest, host.alias("host"), path.alias("path"))
    return parts.withColumn("_judged", judged("host", "path")).select(
        *rest, "host", "path", "_judged.rule", "_judged.verdict")
