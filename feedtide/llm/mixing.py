"""Mix sources to target weights using full epochs plus a quality-weighted sample. Uses only SQL functions.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): sorting
by exponential keys divided by the weights is equivalent to weighted sampling without replacement.
Only a narrow summary table is sorted and summed. It yields a sampling cutoff (``edge``) per source,
and a row is sampled if its sampling key (``turn``) sorts before that cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedtide.llm.corpus import (
    WORD,
    doc_key,
    let,
    build_lookup_table,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from feedtide.llm.prefix_sums import PrefixSums
from feedtide.session import materialize, materialize_with_metrics

MIN_QUALITY = 1e-3


def text_quality() -> Column:
    """Return a cheap quality score in [0, 1]: the fraction of distinct lines times that of letters and whitespace."""
    text = text_or_empty()
    distinct_line_ratio = let(
        split(text, "\n"), lambda lines: size(array_distinct(lines)) / size(lines)
    )
    symbol_count = regexp_count(text, lit(r"[^\p{L}\p{M}\s]"))
    return distinct_line_ratio * (1 - symbol_count / greatest(length(text), lit(1)))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(
        docs.select("source")
        .distinct()
        .select("source", isnull("source").alias("last"), lit(1).alias("one")),
        "mix-sources",
    )
    ranked_sources = PrefixSums(
        sources, {"rank": "one"}, order=["last", "source"]
    ).add_to(sources)
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked_sources.select(
        "source", weights[(col("rank") % len(weight_cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` (occurrences in the mix) to each row.

    ``budget`` times the corpus size is allocated across sources by their ``weight`` in ``weights``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed. Each
    source contributes as many full epochs as fit its target. The remainder is filled, to within half
    a document, by sampling weighted by ``quality`` (`text_quality` by default).

    A null source is treated as a separate source. Null or blank texts and sources without a positive
    weight contribute nothing. Null, NaN or tiny quality values count as `MIN_QUALITY`. Duplicate rows are
    sampled consecutively. The four output columns are overwritten if present, and empty input gives
    empty output. The sample depends only on the rows and ``seed``; ``quality`` must be deterministic.
    """
    summary = _summarise_by_key(docs, quality, seed)
    # This join is cheaper than recounting words, and its rows stay narrow unless the caller selects the text.
    keyed_docs = stash_columns(docs, key=_dedup_key(docs, quality)).join(
        summary.select("key", "turn", "size"), "key"
    )
    mix_plan = _add_copy_counts(
        keyed_docs, _compute_sampling_cutoffs(summary, weights, budget, max_epochs)
    )
    mix_plan = mix_plan.withColumn(
        "copies", when(col("size") > 0, col("copies")).otherwise(0)
    )
    return restore_columns(
        mix_plan, docs.columns, ["size", "source_size", "target", "copies"]
    )


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the unmodified rows of ``docs``, each repeated according to its `plan_mix` copy count.

    Keys are recomputed per row, so no text is shuffled as long as the source list can be broadcast.
    """
    cutoffs = _compute_sampling_cutoffs(
        _summarise_by_key(docs, quality, seed), weights, budget, max_epochs
    )
    non_blank_docs = docs.filter(text_or_empty().rlike(WORD))
    mix_plan = _add_copy_counts(
        stash_columns(
            non_blank_docs,
            key=_dedup_key(non_blank_docs, quality),
            turn=_sampling_key(non_blank_docs, quality, seed),
        ),
        cutoffs,
    )
    return restore_columns(
        mix_plan.select("*", explode(array_repeat(lit(0), "copies"))), docs.columns, []
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    This is a water-filling allocation: each source gets either its cap or a common level times its weight.
    Sources saturate in order of size per weight. Treating each prefix of that order as capped gives a
    candidate level, and the maximum is the true one, so a single scan replaces iterative redistribution.
    """
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources, totals = materialize_with_metrics(
        source_sizes.join(
            source_weights, col("source").eqNullSafe(col("named")), "left"
        ).select(
            "source",
            "source_size",
            (col("source_size") * max_epochs).alias("cap"),
            greatest("weight", lit(0.0)).alias("weight"),
        ),
        "mix-sizes",
        "nvl(sum(source_size), 0) AS size",
        "nvl(sum(weight), 0D) AS weight",
    )
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    prefix_sums = PrefixSums(
        weighted_sources,
        {"cap_before": "cap", "weight_before": "weight"},
        order=["full_at", "source"],
    )
    candidate_level = try_divide(
        budget * totals["size"] - col("cap_before"),
        totals["weight"] - col("weight_before"),
    )
    fill_level = (
        prefix_sums.add_to(weighted_sources).agg(F.max(candidate_level)).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("cap", col("weight") * fill_level).alias("target"),
    )


def _dedup_key(docs: DataFrame, quality: Column | None) -> Column:
    """Build the key that identifies duplicate rows. The default quality is derived from the text, so it is omitted."""
    quality_hash = lit(0) if quality is None else xxhash64(quality.cast("double"))
    return struct(doc_key(docs).alias("doc"), "source", quality_hash.alias("quality"))


def _sampling_key(docs: DataFrame, quality: Column | None, seed: int) -> Column:
    """Build the sampling key: an exponential variate determined by the document and seed, divided by the quality."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_key(docs)), 12) + 0.5
    ) / 2.0**52
    weight = nanvl(
        (text_quality() if quality is None else quality).cast("double"), lit(0.0)
    )
    return -log(uniform) / greatest(weight, lit(MIN_QUALITY))


def _summarise_by_key(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    """Aggregate by ``key`` into ``source``, ``size``, ``turn`` (sampling key), ``repeats`` (row count) and total ``words``."""
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    return materialize(
        docs.groupBy(_dedup_key(docs, quality).alias("key"), word_count.alias("size"))
        .agg(
            F.min(_sampling_key(docs, quality, seed)).alias("turn"),
            count("*").alias("repeats"),
        )
        .selectExpr(
            "key", "key.source", "size", "turn", "repeats", "size * repeats AS words"
        ),
        "mix-keys",
    )


def _compute_sampling_cutoffs(
    summary: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and the sampling cutoff for each source (``named``).

    ``edge`` is the first (turn, key) not fully sampled, if any; ``drawn_repeats`` counts its sampled rows.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and at least one epoch must be allowed."
        )
    row_bytes = "128 + 2 * nvl(octet_length(named), 0)"
    source_sizes = summary.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = build_lookup_table(
        compute_source_targets(source_sizes, weights, float(budget), max_epochs)
        .withColumnRenamed("source", "named")
        .withColumn("epochs", floor(try_divide("target", "source_size"))),
        "mix-targets",
        row_bytes,
    )
    # A row is sampled if its midpoint falls within the target remaining after the full epochs.
    remaining_words = (
        col("target") - col("epochs") * col("source_size") - col("words_before")
    )
    max_repeats = greatest(floor(try_divide(remaining_words, "size") + 0.5), lit(0))
    cutoff = struct(
        struct("turn", "key").alias("edge"), max_repeats.alias("drawn_repeats")
    )
    cutoffs = (
        PrefixSums(
            summary, {"words_before": "words"}, order=["turn", "key"], within=["source"]
        )
        .add_to(summary)
        .join(targets, col("source").eqNullSafe(col("named")))
        .groupBy(*targets.columns)
        .agg(
            F.min(
                when((col("size") > 0) & (max_repeats < col("repeats")), cutoff)
            ).alias("end")
        )
        .select(*targets.columns, "end.*")
    )
    return build_lookup_table(cutoffs, "mix-edges", row_bytes)


def _add_copy_counts(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join rows with ``key`` and ``turn`` columns to their source's cutoff and add ``copies``."""
    sort_key = struct("turn", "key")
    is_sampled = col("edge").isNull() | (sort_key < col("edge"))
    mix_plan = keyed_docs.join(
        cutoffs, col("key.source").eqNullSafe(col("named"))
    ).withColumn("drawn", is_sampled)
    if not cutoffs.filter("drawn_repeats > 0").isEmpty():
        # A cutoff splits a group of duplicates. Materialize them with unique IDs so they can be ranked in parallel.
        in_split_group = (
            (sort_key == col("edge"))
            & (col("drawn_repeats") > 0)
            & col("edge").isNotNull()
        )
        ranking_columns = {"row": monotonically_increasing_id(), "one": lit(1)}
        duplicates = materialize(
            mix_plan.filter(in_split_group).withColumns(ranking_columns), "mix-repeats"
        )
        ranked_duplicates = PrefixSums(
            duplicates, {"rows_before": "one"}, order=["row"], within=["named"]
        ).add_to(duplicates)
        flagged_duplicates = ranked_duplicates.withColumn(
            "drawn", col("rows_before") < col("drawn_repeats")
        )
        mix_plan = mix_plan.filter(~in_split_group).union(
            flagged_duplicates.select(mix_plan.columns)
        )
    return mix_plan.withColumn(
        "copies", (col("epochs") + col("drawn").cast("int")).cast("int")
    )
