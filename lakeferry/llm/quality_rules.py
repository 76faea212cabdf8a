"""Quality filtering by weighted rule voting, rather than requiring every rule to pass.

Each rule labels a text as good or bad, or abstains. A label model estimates each rule's accuracy
from the whole corpus, and documents are filtered on their posterior probability of being good.
This keeps a single outlier statistic from rejecting a good document. No Python runs on executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import concat_matching_names
from lakeferry.llm.label_model import MAX_VOTERS, count_patterns, fit_label_model, vote
from lakeferry.llm.text_statistics import share, text_statistics
from lakeferry.plans.scratch import materialize


def prose_rules() -> dict[str, Column]:
    """Return rules over `text_statistics` columns that vote on whether a text is prose."""
    mean_word_length = share("word_chars", "n_words")
    stop_word_ratio = share("n_stop_words", "n_words")
    odd_ratio = share("n_odd_words", "n_words")
    punct_ratio = share("n_finished_lines", "n_lines")
    # Root type-token ratio: unlike the plain ratio, it barely decreases with text length.
    lexical_diversity = F.col("n_distinct_words") / F.sqrt(
        F.greatest("n_words", F.lit(1))
    )
    return {
        "function_words": vote(
            yes=stop_word_ratio.between(0.1, 0.65), no=stop_word_ratio < 0.03
        ),
        "odd_words": vote(
            yes=(odd_ratio < 0.08) & (F.col("n_words") > 0), no=odd_ratio > 0.3
        ),
        "line_endings": vote(
            yes=punct_ratio >= 0.7, no=(punct_ratio < 0.2) & (F.col("n_lines") > 2)
        ),
        "symbols": vote(no=share("n_symbols", "n_words") > 0.1),
        "capitals": vote(no=share("n_capitals", "word_chars") > 0.3),
        "digits": vote(no=share("n_digits", "word_chars") > 0.25),
        "word_length": vote(no=~mean_word_length.between(3, 10)),
        "repeated_lines": vote(no=share("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(no=share("n_repeat_words", "n_words") > 0.3),
        "variety": vote(no=lexical_diversity < 3),
    }


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> tuple[DataFrame, dict[str, float]]:
    """Return per-document quality results and the estimated accuracy of each rule.

    The results contain the `text_statistics` columns, followed by ``base_failed``, ``kept``,
    ``p_good`` (the posterior) and ``objections`` (the rules that voted no). Regardless of votes,
    a text fails if it has fewer than ``min_words`` words (null and empty texts have none) or more
    than ``max_repeat_percent`` of its words are in repeated phrases. Otherwise it is kept if its
    posterior is at least ``min_probability``. Duplicate rows each count towards the accuracies.
    """
    rules = prose_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS} rules")
    stats_df = text_statistics(docs)
    votes_df = materialize(stats_df.withColumn("votes", F.array(*rules.values())))
    votes, n_words = F.col("votes"), F.col("n_words")
    model = fit_label_model(*count_patterns(votes_df, votes, len(rules)))
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    results_df = votes_df.select(
        *stats_df.columns,
        failed.alias("base_failed"),
        (~failed & (model.posterior(votes) >= min_probability)).alias("kept"),
        model.posterior(votes).alias("p_good"),
        concat_matching_names(
            {name: votes[i] < 0 for i, name in enumerate(rules)}
        ).alias("objections"),
    )
    return results_df, dict(zip(rules, model.accuracies, strict=True))
