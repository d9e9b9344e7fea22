"""Mix sources to target weights under a token budget, using only Spark SQL expressions.

Documents are grouped into a hierarchy such as domain, language, source. The budget is allocated top-down
by weight, and each leaf fills its allocation from seeded passes over its documents. Sampling reduces to
one cutoff per leaf, so document text is only filtered, never sorted or grouped by leaf.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from snapstrata.functions.columns import quoted
from snapstrata.operators.joins import lookup_join
from snapstrata.session import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training mix.

    Attributes:
        levels: The hierarchy columns, from root to leaf. Null is treated as a regular value.
        weights: Each node's weight relative to its siblings, keyed by path: ``("web",)`` or ``("web", "en")``.
            ``"*"`` is a wildcard, and the last matching path takes precedence. Weights default to 1;
            a weight of 0 excludes a node and its subtree.
        tokens: The token budget. If None, defaults to ``share`` times the total token count.
        max_epochs: The maximum number of times a document may be sampled, which limits each leaf's capacity.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.tokens or 0, self.share)
        ):
            raise ValueError("weights and budgets must be finite and not negative")
        if self.max_epochs < 1 or not all(
            0 < len(path) <= len(self.levels) for path in (self.levels, *self.weights)
        ):
            raise ValueError(
                "a mixture needs an epoch, a level, and paths no longer than its levels"
            )


def count_words(text: Column) -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def mix(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with the input columns, ``tokens`` and a zero-based ``epoch``.

    Within a leaf, each epoch orders documents by a hash of the seed, epoch and ``doc_id`` (or the text
    if the id is null). The leaf contributes the shortest prefix of its epochs that meets its budget.
    Documents are never split, so it overshoots by less than one document. Rows sharing an id are sampled together.

    ``tokens`` defaults to the word count of ``text``. Null and negative counts become 0, and those documents
    are included if they fall within the prefix. Input columns named ``tokens`` or ``epoch`` are replaced.
    """
    token_count = greatest(
        count_words(col("text")) if tokens is None else tokens, lit(0)
    ).cast("long")
    keyed_docs = documents.select(
        array(*(col(level).cast("string") for level in mixture.levels)).alias("path"),
        when(col("doc_id").isNull(), xxhash64("text"))
        .otherwise(xxhash64("doc_id"))
        .alias("identity"),
        token_count.alias("tokens"),
        struct(*map(quoted, documents.drop("tokens", "epoch").columns)).alias(
            "document"
        ),
    )
    doc_sizes = materialize(keyed_docs.drop("document"), "document-sizes")
    leaf_totals = doc_sizes.groupBy("path").agg(
        F.sum("tokens").alias("supply"), count("*").alias("documents")
    )
    budgets = allocate_leaf_budgets(materialize(leaf_totals, "supply"), mixture).filter(
        "budget > 0"
    )
    leaves = budgets.selectExpr(
        "path",
        "documents",
        "budget DIV supply AS full_epochs",
        "budget % supply AS rest",
    )
    leaves = materialize(leaves, "budgets")

    sample_hash = xxhash64(lit(mixture.seed), "full_epochs", "identity")
    cutoffs = _compute_sampling_cutoffs(
        lookup_join(doc_sizes, leaves.filter("rest > 0"), "path", "inner").withColumn(
            "draw", sample_hash
        )
    )
    sampling_plan = materialize(
        leaves.join(cutoffs, "path", "left").select("path", "full_epochs", "cutoff"),
        "cutoffs",
    )
    num_epochs = col("full_epochs") + when(sample_hash <= col("cutoff"), 1).otherwise(0)
    sampled = lookup_join(keyed_docs, sampling_plan, "path", "inner").filter(
        num_epochs > 0
    )
    return sampled.select(
        "document.*",
        "tokens",
        explode(sequence(lit(0), (num_epochs - 1).cast("int"))).alias("epoch"),
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to leaves with a ``path`` (array of level values) and ``supply`` (token count).

    Each node is capped at the capacity of its leaves. Any shortfall is redistributed to its siblings
    by weight, and only what they cannot cover passes to the parent's siblings. The budgets sum to
    the mixture's budget or the total capacity, whichever is smaller.
    """
    depths = range(1, len(mixture.levels) + 1)
    is_included = (
        array_min(array(*(_node_weight(mixture, depth) for depth in depths))) > 0
    )
    leaves = leaf_totals.withColumn(
        "capacity", when(is_included, col("supply") * mixture.max_epochs).otherwise(0)
    )
    total_tokens, capacity = (
        value or 0 for value in leaves.agg(F.sum("supply"), F.sum("capacity")).first()
    )
    budget = min(
        (
            round(total_tokens * mixture.share)
            if mixture.tokens is None
            else mixture.tokens
        ),
        capacity,
    )

    budgets = None
    for depth in depths:
        nodes = leaves.filter("capacity > 0").groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(mixture, depth),
            }
        )
        if budgets is None:
            budgets = _allocate_among_siblings(
                nodes.withColumn("available", lit(budget))
            )
        else:
            budgets = _allocate_among_siblings(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )
    return leaf_totals.join(budgets, "path", "left").fillna({"budget": 0})


def _node_weight(mixture: Mixture, depth: int) -> Column:
    """Return the weight of the node at ``depth`` on a row's ``path``."""
    cases = []
    for path, weight in reversed(list(mixture.weights.items())):
        if len(path) == depth:
            conditions = [
                col("path")[index].eqNullSafe(value)
                for index, value in enumerate(path)
                if value != "*"
            ]
            cases.append(
                when(reduce(lambda a, b: a & b, conditions, lit(True)), float(weight))
            )
    return coalesce(*cases, lit(1.0))


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate the ``available`` budget among siblings by water-filling, rounded to whole tokens.

    Each gets ``min(level * weight, capacity)``. With siblings sorted by ``capacity / weight``, the level is
    the maximum, over all positions, of the remaining budget divided by the remaining weight.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_capacity = F.sum("capacity").over(saturation_window) - col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy((col("capacity") / col("weight")).desc(), desc("path"))
    )
    nodes = nodes.withColumn(
        "level", (col("available") - preceding_capacity) / remaining_weight
    )
    nodes = nodes.withColumn(
        "exact", least(F.max("level").over(sibling_window) * col("weight"), "capacity")
    )
    nodes = nodes.withColumn("whole", floor("exact"))
    remainder = col("available") - F.sum("whole").over(sibling_window)
    rounds_up = (
        row_number().over(sibling_window.orderBy(col("whole") - col("exact"), "path"))
        <= remainder
    )
    return nodes.select(
        "path", least(col("whole") + rounds_up.cast("long"), "capacity").alias("budget")
    )


def _compute_sampling_cutoffs(hashed_docs: DataFrame) -> DataFrame:
    """Find the sampling hash (``draw``) at which each leaf's cumulative token count reaches ``rest``.

    A leaf's n documents are bucketed into about sqrt(n) hash ranges. The bucket totals identify the
    bucket containing the cutoff, so only that bucket needs to be sorted.
    """
    hashed_docs = hashed_docs.withColumn(
        "range", floor(col("draw") / 2.0**64 * sqrt("documents"))
    )
    cutoff_buckets = _find_cumulative_cutoff(hashed_docs, "range")
    candidates = lookup_join(
        hashed_docs.drop("rest"), cutoff_buckets, ["path", "range"], "inner"
    )
    return _find_cumulative_cutoff(candidates, "draw").select(
        "path", col("draw").alias("cutoff")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``rest``.

    In the result, ``rest`` is the budget remaining just before that value.
    """
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    return (
        totals.withColumn("rest", col("rest") - preceding_tokens)
        .filter("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )
