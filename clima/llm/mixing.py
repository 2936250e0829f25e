"""Mixing documents so that the domains' shares of all tokens match target weights.

A document belongs to every domain to some degree. A naive Bayes classifier, learned from a labelled table, gives each
document's domain posteriors from the frequencies of a few letters and letter pairs in its whole text: those that best
tell each two domains apart in the labelled texts. Projected gradient steps then fit a nonnegative rate per document
such that the expected tokens of each domain match the targets. They start from 1 and stop when the targets are met, or
when nothing moves any more because no rates meet them; a warning then names the shares reached. A step needs only the
domain totals of the step before, so the corpus is never collected: each step is one grouped sum.

Everything is DataFrame functions. Rows: a null or empty text has no tokens and the domains' prior as posterior; it
does not count, but gets a rate. Repeated rows count each for itself. Labels naming a domain without a target are
not used; without any label every document has the same posteriors. An empty table gives an empty result.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from itertools import combinations
from math import log, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clima.session import materialize

#: Labelled texts from which the telling signs are chosen; the classifier itself counts all labelled texts.
SIGN_TEXTS = 2000
#: Signs chosen for each two domains.
SIGNS_PER_PAIR = 4
#: Frequencies fall into classes of a factor of two each; 0 means none.
CLASSES = 10
#: Largest error of a domain's share, and the part of the squared error that a step must at least remove; where it
#: removes less, the targets are out of reach.
CLOSE, GAIN = 5e-4, 1e-3
#: Differences between domains below this part of the largest do not lengthen a step.
FLAT = 0.01
#: Steps after which the rates so far are stored.
STORED = 20


def sign_texts(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``id, text, domain`` of the :data:`SIGN_TEXTS` labelled texts with the smallest hashes.

    They are chosen by id, so that no other text is sorted or moved.
    """
    docs = docs.where("text <> ''")
    chosen = docs.select("id").join(labelled, "id").orderBy(F.xxhash64("id"), "id").limit(SIGN_TEXTS).distinct()
    return materialize(docs.join(F.broadcast(chosen), "id").select("id", "text", "domain"), "sign-texts")


def telling_signs(some: DataFrame, domains: list[str]) -> list[str]:
    """Letters and letter pairs whose frequencies differ most between each two of the domains.

    ``some`` has ``id, text, domain``.
    """
    some = some.repartition(SIGN_TEXTS // 50)  # a text takes many times its size while its letters are counted
    letters = some.select("id", "domain", F.split("text", "").alias("one")).withColumn("size", F.size("one"))
    pairs = F.zip_with(F.slice("one", 1, F.col("size") - 1), F.slice("one", 2, F.col("size") - 1),
                       lambda a, b: F.concat(a, b))
    shares = letters.select("id", "domain", "size", F.explode(F.concat("one", pairs)).alias("sign")).groupBy(
        "id", "domain", "size", "sign").agg(F.count("*").alias("n")).withColumn("share", F.col("n") / F.col("size"))
    rows = dict(letters.groupBy("domain").count().collect())
    known = [d for d in domains if rows.get(d)]
    of = lambda d, value: F.coalesce(F.sum(F.when(F.col("domain") == d, value)), F.lit(0.0)) / rows[d]
    share, everyone = F.col("share"), sum(rows.values())
    sums = shares.groupBy("sign").agg((F.sum(share * share) / max(everyone, 1)).alias("spread"), *[
        c for i, d in enumerate(known) for c in (of(d, share).alias(f"m{i}"), of(d, share * share).alias(f"q{i}"))])
    noise = lambda i: (F.col(f"q{i}") - F.col(f"m{i}") ** 2 + F.col("spread")) / rows[known[i]]
    apart = [F.struct(F.lit(f"{i} {j}").alias("pair"), (F.abs(F.col(f"m{i}") - F.col(f"m{j}")) / F.sqrt(
        noise(i) + noise(j))).alias("gap")) for i, j in combinations(range(len(known)), 2)]
    if not apart:
        return [" "]
    # Rounded, as sums of equal shares differ in their last digits with the order of the rows.
    best = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc(F.round("gap", 9)), "sign"))
    found = sums.select("sign", F.inline(F.array(*apart))).withColumn("place", best).where(
        F.col("place") <= SIGNS_PER_PAIR).select("sign").distinct().collect()  # a few for each two domains
    return sorted(row["sign"] for row in found) or [" "]


def sign_classes(text: Column, signs: list[str]) -> Column:
    """The frequency class of each of ``signs`` in ``text``, which is scanned once for each of them."""
    found = lambda sign: (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sign), F.lit("")))) / len(
        sign.encode()) * len(sign)
    grade = lambda x: F.when(x <= 0, 0).otherwise(F.greatest(F.lit(1), F.least(
        F.lit(CLASSES - 1), F.lit(CLASSES) + F.floor(F.log2(x)).cast("int")))).cast("int")
    letters = F.struct(F.array(*map(found, signs)).alias("found"), F.greatest(F.length(text), F.lit(1)).alias("size"))
    return _bound(letters, lambda t: F.transform(t["found"], lambda n: grade(n / t["size"])))


def _numbers(values: list) -> Column:
    """A literal array, or array of arrays, of doubles."""
    text = lambda v: f"{v!r}D" if isinstance(v, float) else f"array({', '.join(map(text, v))})"
    return F.expr(text(values))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``id, tokens, belief``: words of each document and its posterior for each domain.

    ``docs`` has ``id, text``; ``labelled`` has ``id, domain``.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
    labelled = materialize(labelled.where(F.col("domain").isin(domains)).select("id", "domain").distinct(), "domains")
    signs = telling_signs(sign_texts(docs, labelled), domains)
    read = materialize(docs.select("id", tokens.cast("long").alias("tokens"), sign_classes(text, signs).alias("signs")),
                       "signs")
    known = read.join(labelled, "id")
    counts = {(r[0], r[1], r[2]): r[3] for r in known.select("domain", F.posexplode("signs")).groupBy(
        "domain", "pos", "col").count().collect()}  # at most domains x signs x classes rows
    rows = {d: sum(counts.get((d, 0, c), 0) for c in range(CLASSES)) for d in domains}
    total = sum(rows.values())
    prior = [log((rows[d] + 1) / (total + len(domains))) for d in domains]
    chances = [[log((counts.get((d, s, c), 0) + 0.5) / (rows[d] + 0.5 * CLASSES)) for s in range(len(signs))
                for c in range(CLASSES)] for d in domains]
    # Signs are not independent: dividing by the root of their number keeps posteriors soft.
    score = _bound(F.transform("signs", lambda c, i: i * CLASSES + c + 1), lambda at: F.transform(
        F.arrays_zip(_numbers(prior).alias("prior"), _numbers(chances).alias("chance")), lambda d: F.aggregate(
            at, F.lit(0.0), lambda s, i: s + F.element_at(d["chance"], i)) / sqrt(len(signs)) + d["prior"]))
    odds = _bound(score, lambda s: _bound(F.array_max(s), lambda top: F.transform(s, lambda x: F.exp(x - top))))
    belief = _bound(odds, lambda o: _bound(F.aggregate(o, F.lit(0.0), lambda x, y: x + y), lambda all_: F.transform(
        o, lambda x: x / all_)))
    flat = _numbers([(rows[d] + 1) / (total + len(domains)) for d in domains])
    return read.select("id", "tokens", F.when(F.col("tokens") > 0, belief).otherwise(flat).alias("belief"))


def rate(start: Column, belief: Column, pulls: list[list[float]]) -> Column:
    """A document's rate after one projected gradient step for each of ``pulls`` (a value per domain)."""
    if not pulls:
        return start
    dot = lambda pull: F.aggregate(F.zip_with(belief, pull, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(F.transform(_numbers(pulls), dot), start, lambda r, slope: F.greatest(F.lit(0.0), r - slope))


def domain_totals(rows: DataFrame, rate_: Column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain when every document appears ``rate_`` times, and how alike the domains are:
    tokens times the beliefs of each two domains, over documents with a rate above 0."""
    held = lambda r: F.transform("belief", lambda p: F.col("tokens") * r * p)
    both = lambda r: F.flatten(F.transform("belief", lambda p: F.transform("belief", lambda q: F.when(
        r > 0, F.col("tokens") * p * q).otherwise(0.0))))
    sums = dict(rows.select(F.posexplode(_bound(rate_, lambda r: F.concat(held(r), both(r))))).groupBy("pos").agg(
        F.sum("col")).collect())
    found = np.array([sums.get(i, 0.0) for i in range(size + size * size)])
    return found[:size], found[size:].reshape(size, size)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col, tokens, belief, rate`` of every row: how often each document should appear, on average.

    ``labelled`` has ``id_col`` and ``domain``; ``targets`` gives each domain's share of all tokens.
    """
    domains = sorted(targets)
    rows = materialize(posteriors(docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text"), labelled.select(
        F.col(id_col).alias("id"), "domain"), domains), "posteriors").withColumn("rate", F.lit(1.0))
    return fit_rates(rows, np.array([targets[d] for d in domains]) / sum(targets.values())).select(
        F.col("id").alias(id_col), "tokens", "belief", "rate")


def fit_rates(rows: DataFrame, weight: np.ndarray) -> DataFrame:
    """``rows`` with the ``rate`` at which the domains' shares of all tokens are ``weight``.

    Errors are weighed by how alike the domains are, so that few steps do. In this measure no step can lead away from
    the targets; they are out of reach once a step hardly gains.
    """
    pulls: list[list[float]] = []
    tokens, error, scale = 0.0, np.inf, np.zeros((len(weight), len(weight)))
    while True:
        totals, alike = domain_totals(rows, rate(F.col("rate"), F.col("belief"), pulls), len(weight))
        if not tokens:  # at first all rates are 1
            tokens = alike.sum()
            if not tokens:
                return rows
            spread, ways = np.linalg.eigh(alike / tokens)
            scale = ways / np.maximum(spread, FLAT * spread.max()) @ ways.T
        shares = totals / tokens
        if np.abs(shares - weight).max() < CLOSE:
            break
        off = (shares - weight) @ scale @ (shares - weight)
        if off > (1 - GAIN) * error:
            warnings.warn(f"no rates meet the target shares {weight.round(4).tolist()}; reached {shares.round(4).tolist()}")
            break
        error = off
        pulls.append((scale @ (shares - weight)).tolist())
        if len(pulls) == STORED:
            rows = materialize(rows.withColumn("rate", rate(F.col("rate"), F.col("belief"), pulls)), "rates")
            pulls = []
    return rows.withColumn("rate", rate(F.col("rate"), F.col("belief"), pulls))


def copies(rate_: Column, key: Column) -> Column:
    """Whole copies of a row whose mean is its rate; the fraction is decided by the key's hash alone."""
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor(rate_) + F.when(draw < rate_ - F.floor(rate_), 1).otherwise(0)).cast("int")
