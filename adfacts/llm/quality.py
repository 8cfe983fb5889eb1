"""Document quality by a sparse ensemble of rules over text statistics.

Small trees are grown on a labelled sample of the statistics, and every path in them
becomes a rule: a conjunction of bounds. A logistic model with a lasso penalty
weighs the rules and drops most. What is left compiles into one Spark column
expression, so that scoring runs inside the scan of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.labelled import held_out, sample
from adfacts.llm.tables import read_table

EACH = 5000
TREES, DEPTH, LEAST = 40, 3, 5
PENALTY = 0.002

Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: str = "text") -> dict[str, Column]:
    """Counts and ratios over the whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    words, chars = F.greatest(count(r"\S+"), F.lit(1.0)), F.greatest(F.length(text).cast("double"), F.lit(1.0))
    return {
        "words": count(r"\S+"),
        "word_length": chars / words,
        "capitals": count(r"\p{Lu}") / chars,
        "digits": count("[0-9]") / chars,
        "symbols": count(r"[^\p{L}\p{N}\s.,;:!?'\"()-]") / chars,
        "shouts": count("!") / words,
        "stops": count("[.,;:?]") / words,
        "lines": (count("\n") + 1) / words,
        "distinct": F.size(F.array_distinct(F.split(text, r"\s+"))) / words,
    }


def grow(x: np.ndarray, y: np.ndarray, names: list[str], draw: np.random.Generator) -> list[Rule]:
    """The paths of one tree on a random half of the rows and features; each split lowers the squared error most."""
    rules: list[Rule] = []
    features = draw.permutation(x.shape[1])[: max(2, x.shape[1] * 2 // 3)]

    def split(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules.append(path)
        if len(path) == DEPTH or len(rows) < 2 * LEAST or y[rows].min() == y[rows].max():
            return
        best = (1e-9, 0, 0.0)
        whole = y[rows].sum() ** 2 / len(rows)
        for f in features:
            order = np.argsort(x[rows, f], kind="stable")
            value, left = x[rows[order], f], np.cumsum(y[rows[order]])
            at = np.arange(LEAST, len(rows) - LEAST + 1)
            at = at[value[at - 1] < value[np.minimum(at, len(rows) - 1)]]
            if len(at):
                gain = left[at - 1] ** 2 / at + (left[-1] - left[at - 1]) ** 2 / (len(rows) - at) - whole
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    best = (float(gain[i]), int(f), float((value[at[i] - 1] + value[at[i]]) / 2))
        if best[0] > 1e-9:
            over = x[rows, best[1]] > best[2]
            if over.any() and not over.all():
                for side in (False, True):
                    split(rows[over == side], (*path, (names[best[1]], side, best[2])))

    split(np.flatnonzero(draw.random(len(y)) < 0.5), ())
    return rules


def holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, names.index(f)] > bound) == over for f, over, bound in rule])


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with an L1 penalty, by accelerated proximal gradient."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1)
    weight = ahead = np.zeros(x.shape[1])
    for t in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        moved = ahead - rate * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        ahead = moved + t / (t + 3) * (moved - weight)
        weight = moved
    return weight[:-1], float(weight[-1])


@dataclass
class Rules:
    weights: dict[Rule, float]
    start: float

    def score(self) -> Column:
        """The score, over columns named as `statistics` names them."""
        total = F.lit(self.start)
        for rule, weight in self.weights.items():
            held = [F.col(f) > bound if over else F.col(f) <= bound for f, over, bound in rule]
            total = total + F.when(reduce(Column.__and__, held), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(documents: DataFrame, labels: DataFrame, each: int = EACH, seed: int = 11) -> Rules:
    """Rules for `labels.quality`, from at most `each` documents of either class outside the held-out fold."""
    named = statistics()
    rows = sample(documents, labels, "quality", each, *[c.alias(n) for n, c in named.items()])
    y = np.array([r.y for r in rows], float)
    if len(set(y)) < 2:
        return Rules({}, 4.0 * (y.mean() * 2 - 1) if len(y) else 0.0)
    x, names = np.array([r[1:] for r in rows], float), list(named)
    draw = np.random.default_rng(seed)
    distinct = {}
    for _ in range(TREES):
        for rule in grow(x, y, names, draw):
            distinct.setdefault(holds(rule, x, names).tobytes(), rule)
    rules = list(distinct.values())
    if not rules:  # nothing tells the classes apart
        return Rules({}, float(np.log(y.mean() / (1 - y.mean()))))
    weights, start = lasso(np.column_stack([holds(r, x, names) for r in rules]).astype(float), y, PENALTY)
    return Rules({r: float(w) for r, w in zip(rules, weights) if w}, start)


def scored(documents: DataFrame, rules: Rules) -> DataFrame:
    """(doc_id, score) of every row: from 0 to 1, higher for better texts; an empty or null text has a score too."""
    return documents.select("doc_id", *[c.alias(n) for n, c in statistics().items()]).select("doc_id", rules.score().alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the `documents` table, learned from `labels`."""
    documents = read_table(spark, folder, "documents")
    rules = fit(documents, read_table(spark, folder, "labels"))
    return scored(documents, rules).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
