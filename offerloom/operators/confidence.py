"""Compute the exact probability that at least one of a value's sentences is true.

Sentences may share variables, so their probabilities cannot simply be summed. Following Koch and
Olteanu, "Conditioning Probabilistic Databases" (VLDB 2008), a set of sentences is decomposed by
branching on a variable (Shannon expansion) and by splitting it into independent components.

A *clause* is a satisfiable sentence, stored as a sorted array of ``(var, alt, prob)``. Mutually
exclusive clauses are evaluated with a sum, and independent ones with a product. Any other group is
a subproblem (identified by the ``tangle`` column) that is decomposed with joins, always with one
clause per row, so the branches of an expensive value are distributed across the cluster. The
problem is #P-hard: highly interdependent sentences take exponential work regardless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    md5,
    product,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from offerloom.functions.sentences import assignment, is_contradictory, read_sentence
from offerloom.operators.components import connected_components
from offerloom.operators.dictionaries import normalize_probabilities
from offerloom.operators.skew import (
    combine_sides,
    lookup_join,
    split_by_group_size,
    union_all,
)
from offerloom.operators.tagged import TAGGED_VALUE_KEY, with_definitions
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import (
    materialize,
    staged_result,
    materialize_with_metrics,
)

# Maximum number of rows per value to aggregate in a single task.
MAX_SMALL_GROUP_ROWS = 1000

# Finding independent components is the costliest step, so it runs after this many Shannon expansions.
SPLITS_BEFORE_DECOMPOSITION = 2

# Floating-point error allowed when subtracting all of a variable's probabilities from 1.
_ROUNDING_TOLERANCE = 1e-15


@staged_result
def value_confidence(
    tagged: DataFrame, definitions: DataFrame, key: Sequence[str] = TAGGED_VALUE_KEY
) -> DataFrame:
    """Return ``prob`` per ``key``, which must include ``dict_name``; 0 if no sentence is satisfiable."""
    key = list(key)
    normalized = normalize_probabilities(definitions)
    # Group sizes are counted by key hash; a collision can only send a small group down the slow path.
    hashed = tagged.withColumn("_value", xxhash64(*key))
    small, large = split_by_group_size(hashed, ["_value"], MAX_SMALL_GROUP_ROWS)
    aggregated = _aggregate_small_groups(_explode_terms(small, normalized, key), key)
    is_unresolved = isnull("prob")
    values, metrics = materialize_with_metrics(
        union_all(
            [aggregated, _build_clauses(_explode_terms(large, normalized, key), key)]
        ),
        open=count_if(is_unresolved),
    )
    results = [values.filter(~is_unresolved).drop("clause")]
    if metrics["open"]:
        results.append(
            _compute_dnf_probability(
                values.filter(is_unresolved).drop("prob"), key, depth=0
            )
        )
    return union_all(results).withColumn("prob", least("prob", lit(1.0)))


def _explode_terms(
    tagged: DataFrame, definitions: DataFrame, key: list[str]
) -> DataFrame:
    """Explode sentences into one row per assignment; ``_n_terms`` is null if unsatisfiable as written.

    Only sentences with multiple assignments keep their text, which is used to regroup their rows.
    """
    assignments = col("assignments")
    n_terms = array_size("assignments")
    parsed = tagged.withColumn(
        "assignments", sort_array(read_sentence(col("sentence")))
    )
    sentences = parsed.select(
        *key,
        assignments,
        when(n_terms > 1, array_join(assignments, "&")).alias("_text"),
        when(~is_contradictory(assignments), n_terms).alias("_n_terms"),
    )
    return with_definitions(sentences, definitions).drop("assignments", "assignment")


def _build_clauses(terms: DataFrame, key: list[str]) -> DataFrame:
    """Return ``(key, clause)`` per distinct sentence; the clause is null if it is unsatisfiable."""
    sentence = coalesce("_text", assignment(col("var"), col("alt")))
    defined_terms = collect_set(when(isnotnull("prob"), struct("var", "alt", "prob")))
    clause = when(
        size(defined_terms) == col("_n_terms"), sort_array(defined_terms)
    ).alias("clause")
    return terms.groupBy(*key, sentence, "_n_terms").agg(clause).select(*key, "clause")


def _aggregate_small_groups(terms: DataFrame, key: list[str]) -> DataFrame:
    """Return each small group's ``prob`` in one shuffle, or its clauses if it needs decomposition."""
    # Two aggregations share this shuffle's tasks, so double the partition count.
    repartitioned = terms.repartition(
        2 * get_shuffle_partitions(terms.sparkSession), *key
    )
    unresolved_clauses = when(_needs_decomposition(), collect_list("clause")).alias(
        "_tangle"
    )
    aggregated = (
        _build_clauses(repartitioned, key)
        .groupBy(*key)
        .agg(unresolved_clauses, _exclusive_or_probability(_chance()))
    )
    prob = when(isnull("_tangle"), col("prob")).alias("prob")
    return aggregated.select(*key, prob, explode_outer("_tangle").alias("clause"))


def _compute_dnf_probability(
    clauses: DataFrame, key: list[str], depth: int
) -> DataFrame:
    """Compute ``(key, prob)`` from materialized, distinct ``(key, clause)``; null clauses are false."""
    checksums = [
        F.sum(xxhash64(lit(seed), "clause").cast("decimal(20,0)")) for seed in (1, 2)
    ]
    groups, metrics = materialize_with_metrics(
        clauses.groupBy(*key).agg(
            when(_needs_decomposition(), unhex(md5(concat_ws(" ", *checksums)))).alias(
                "_content"
            ),
            _exclusive_or_probability(_chance()),
        ),
        tangled=count("_content"),
    )
    resolved = groups.filter(isnull("_content"))
    unresolved = groups.filter(isnotnull("_content"))
    if not metrics["tangled"]:
        return resolved.drop("_content")

    # Different branches often yield the same clauses, so deduplicate groups by content hash.
    # Otherwise the work would double at every step, even for a simple chain of sentences.
    representatives = unresolved.groupBy("_content").agg(
        F.min(struct(*key)).alias("_key")
    )
    representative_clauses = lookup_join(
        clauses.filter(isnotnull("clause")),
        representatives.select("_key.*", "_content"),
        key,
    )
    subproblems = materialize(
        representative_clauses.select(col("_content").alias("tangle"), "clause")
    )
    should_decompose = (
        depth % (SPLITS_BEFORE_DECOMPOSITION + 1) == SPLITS_BEFORE_DECOMPOSITION
    )
    solved = materialize(
        (
            _decompose_independent_components
            if should_decompose
            else _apply_shannon_expansion
        )(subproblems, depth + 1)
    )
    newly_resolved = lookup_join(
        unresolved.drop("prob"), solved.toDF("_content", "prob"), ["_content"]
    )
    return union_all([resolved, newly_resolved]).drop("_content")


def _decompose_independent_components(clauses: DataFrame, depth: int) -> DataFrame:
    # A hash collision can only merge two components, which costs time but not accuracy.
    first_variable = xxhash64("tangle", col("clause.var")[0])
    edges = clauses.withColumn("var", explode("clause.var")).select(
        first_variable.alias("a"), xxhash64("tangle", "var").alias("b")
    )
    component_clauses = lookup_join(
        clauses.withColumn("node", first_variable),
        connected_components(edges),
        ["node"],
        "left",
    ).select("tangle", coalesce("component", "node").alias("part"), "clause")
    component_probs = _compute_dnf_probability(
        materialize(component_clauses), ["tangle", "part"], depth
    )
    return component_probs.groupBy("tangle").agg(
        _independent_or_probability(col("prob"))
    )


def _apply_shannon_expansion(clauses: DataFrame, depth: int) -> DataFrame:
    """Branch each subproblem on its most frequent variable, unless its clauses share no variables."""
    occurrences = clauses.select("tangle", explode("clause.var").alias("var"))
    pivots = occurrences.groupBy("tangle", "var").count().groupBy("tangle")
    pivots = pivots.agg(
        max_by("var", struct("count", xxhash64("var"))).alias("pivot"),
        (F.max("count") > 1).alias("is_shared"),
    )
    pivot_term = get(F.filter("clause", lambda term: term["var"] == col("pivot")), 0)
    split_clauses, metrics = materialize_with_metrics(
        lookup_join(clauses, pivots, ["tangle"]).select(
            "tangle",
            "is_shared",
            _chance().alias("chance"),
            pivot_term["alt"].alias("case"),
            pivot_term["prob"].alias("weight"),
            F.filter("clause", lambda term: term["var"] != col("pivot")).alias(
                "clause"
            ),
        ),
        shared=count_if("is_shared"),
    )
    independent = split_clauses.filter(~col("is_shared")).groupBy("tangle")
    results = [independent.agg(_independent_or_probability(col("chance")))]
    if metrics["shared"]:
        results.append(
            _sum_weighted_branches(
                split_clauses.filter("is_shared").drop("is_shared", "chance"), depth
            )
        )
    return union_all(results)


def _sum_weighted_branches(split_clauses: DataFrame, depth: int) -> DataFrame:
    # One branch per pivot alternative referenced by a clause, plus a default (case 0) for the rest.
    branch_key = ["tangle", "case"]
    with_pivot = split_clauses.filter(isnotnull("case"))
    without_pivot = split_clauses.filter(isnull("case"))
    explicit_branches = materialize(
        with_pivot.groupBy(*branch_key, "weight").agg(
            F.min(size("clause")).alias("shortest")
        )
    )
    default_branches = (
        explicit_branches.groupBy("tangle")
        .agg(lit(0).alias("case"), (1 - F.sum("weight")).alias("weight"))
        .filter(col("weight") > _ROUNDING_TOLERANCE)
    )
    unresolved = union_all(
        [explicit_branches.filter(col("shortest") > 0), default_branches]
    ).select(*branch_key)
    sides = union_all(
        [
            unresolved.withColumn("side", lit("cases")),
            without_pivot.withColumn("side", lit("free")),
        ]
    )
    replicated_clauses = (
        combine_sides(sides, ["tangle"], "side", ["cases", "free"])
        .filter(isnotnull("free"))
        .select("tangle", "cases.case", "free.clause")
    )
    branch_clauses = materialize(
        union_all([with_pivot.drop("weight"), replicated_clauses]).distinct()
    )
    weighted = lookup_join(
        _compute_dnf_probability(branch_clauses, branch_key, depth),
        union_all([explicit_branches, default_branches]),
        branch_key,
    )
    return weighted.groupBy("tangle").agg(
        F.sum(col("weight") * col("prob")).alias("prob")
    )


def _needs_decomposition() -> Column:
    # Distinct clauses over the same variables are mutually exclusive; an empty clause is always true.
    variables = col("clause.var")
    return (F.min(variables) != F.max(variables)) & (F.min(array_size("clause")) > 0)


def _chance() -> Column:
    return aggregate("clause.prob", lit(1.0), lambda acc, prob: acc * prob)


def _exclusive_or_probability(prob: Column) -> Column:
    return least(coalesce(F.sum(prob), lit(0.0)), lit(1.0)).alias("prob")


def _independent_or_probability(prob: Column) -> Column:
    return (1 - product(1 - prob)).alias("prob")
