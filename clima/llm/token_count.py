"""Exact token counts of whole documents with a public tokenizer file.

A huge stretch of text is encoded in overlapping chunks with offsets. Neighbouring chunks are spliced at an offset
inside the overlap where both encodings have a token boundary and where the characters prove it: a letter or digit
before ASCII punctuation always ends a word of the tokenizer, whatever stands around it. If the overlap holds no
such boundary it is widened, in the end to the whole of the previous chunk.

Where the tokenizer drops white space, white space is a proven boundary as well: a document's count is then the sum
over its words, and each distinct word is encoded once per worker.

Rows: null and empty texts have 0 tokens. Rows are independent, so repeated rows and ties need no rule; an empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Longest stretch encoded in one call while splicing works, in characters.
CHUNK = 65_536
#: First overlap of neighbouring chunks, in characters.
OVERLAP = 256
#: Distinct words remembered by one worker; the memory starts anew beyond that.
MEMORY = 1_500_000
WHITE = str.maketrans("\t\n\r", "   ")

_open: dict[str, tuple] = {}


def _tokenizer(path: str) -> tuple:
    """The tokenizer, its word memory, and whether it drops white space; loaded once per worker."""
    if path not in _open:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            import sentencepiece

            _open[path] = sentencepiece.SentencePieceProcessor(model_file=path), {}, False
        else:
            from tokenizers import Tokenizer

            found = Tokenizer.from_file(path)
            ids = lambda text: found.encode(text, add_special_tokens=False).ids
            _open[path] = found, {}, not ids(" \n") and ids(" a b") == ids("a") + ids("b")
    return _open[path]


def joint_boundary(text: str, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> tuple[int, int] | None:
    """The last proven boundary that both encodings have: how many tokens of ``left`` lie before it, and of ``right``.

    Tokens are (start, end) offsets in ``text``.
    """
    starts = {start: i for i, (start, _) in reversed(list(enumerate(right)))}
    for i in range(len(left) - 1, 0, -1):
        at = left[i][0]
        if at <= right[0][0]:
            return None
        if (at in starts and left[i - 1][1] == at and starts[at] and right[starts[at] - 1][1] == at
                and text[at - 1].isascii() and text[at - 1].isalnum()
                and text[at].isascii() and text[at].isprintable() and not text[at].isalnum() and text[at] != " "):
            return i, starts[at]
    return None


def count_stretch(encode: Callable[[str], list[tuple[int, int]]], text: str, chunk: int = CHUNK,
                  overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks; ``encode`` returns the (start, end) of each token."""
    start, end, done = 0, min(len(text), chunk), 0
    tokens = encode(text[:end])
    while end < len(text):
        wide, stop = overlap, min(len(text), end + chunk)
        while True:
            begin = max(start, end - wide)
            more = [(a + begin, b + begin) for a, b in encode(text[begin:stop])]
            if begin == start:  # nothing is left to widen: this encoding replaces the last
                tokens = more
                break
            if more and (joint := joint_boundary(text, tokens, more)):
                done += joint[0]
                tokens = more[joint[1]:]
                start = tokens[0][0]
                break
            wide *= 4
        end = stop
    return done + len(tokens)


def _count(path: str, texts: list[str]) -> list[int]:
    """Tokens of each text by a ``tokenizers`` file."""
    tokenizer, known, by_word = _tokenizer(path)

    def stretch(text: str) -> int:
        return count_stretch(lambda part: tokenizer.encode(part, add_special_tokens=False).offsets, text)

    if not by_word:
        return [stretch(t) for t in texts]
    split = [t.translate(WHITE).split(" ") for t in texts]
    new = {w for words in split for w in words if w not in known}
    if len(known) + len(new) > MEMORY:
        known.clear()
        new = {w for words in split for w in words}
    short = [w for w in new if len(w) <= CHUNK]
    for at in range(0, len(short), 20_000):
        part = short[at:at + 20_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    known.update((w, stretch(w)) for w in new if len(w) > CHUNK)
    return [sum(map(known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer_path`` names a ``tokenizers`` JSON file or a ``sentencepiece`` model, readable on every executor.
    A sentencepiece model keeps white space, so its texts are encoded whole.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [t if isinstance(t, str) else "" for t in rows["text"]]
            sizes: list[int] = []
            if tokenizer_path.endswith(".model"):
                pieces = _tokenizer(tokenizer_path)[0]
                sizes = [len(pieces.encode(t, num_threads=1)) for t in texts]
            else:
                at = 0
                while at < len(texts):  # a few MB of text at a time
                    to, held = at, 0
                    while to < len(texts) and (to == at or held < 4_000_000):
                        held += len(texts[to])
                        to += 1
                    sizes += _count(tokenizer_path, texts[at:to])
                    at = to
            yield pd.DataFrame({"id": rows["id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": sizes,
                                "over_limit": [n > limit for n in sizes]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInPandas(counted, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed(
        "id", id_col)
