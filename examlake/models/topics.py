"""Short-text topic modelling: a mixture of unigrams (Nigam et al., 2000) initialised from anchor words.

Short documents cover a single topic and are too sparse for LDA. Each topic is instead seeded with a
word that has a distinctive co-occurrence pattern, and a naive Bayes model is refitted on its own
assignments until convergence. The model is a table with one row per recurring word, with no limit on
vocabulary size. Fitting is deterministic, so the same documents produce the same topics.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    when,
    zip_with,
)

from examlake.models import ConvergenceError
from examlake.operators.joins import join_lookup
from examlake.sources.lake import write_and_read_zone
from examlake.workspace import Measured, checkpoint_with_metrics, scratch_table

_POWER_ITERATIONS = 6
_WORDS_PER_TOPIC = 8
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{2,}"
_URL_OR_MENTION_PATTERN = r"https?://\S+|@\w+"
# This token is added to every document, so its row in the model holds the document count per topic.
_DOCUMENT_SENTINEL = ""


def discover_topics(
    df: DataFrame,
    text_col: str,
    n_topics: int,
    path: str,
    ignore: Sequence[str] = (),
    tolerance: float = 1e-4,
    max_refits: int = 200,
) -> DataFrame:
    """Replace ``text_col`` with ``topic_id``, ``topic_probability`` and ``topic_words``.

    Each topic's top words are also written to ``path``. Words in ``ignore`` are treated as stop words,
    which is useful for the search terms that selected the documents. A document with no recurring words
    is assigned the largest topic, with that topic's prior as its probability. Converges when the
    log-likelihood changes by at most ``tolerance`` per token, and raises ``ConvergenceError`` if that
    takes more than ``max_refits`` iterations.
    """
    stop_words = [
        word for term in ignore for word in re.findall(r"[^\W\d_]+", term.lower())
    ]
    cleaned_text = regexp_replace(
        lower(coalesce(text_col, lit(""))), _URL_OR_MENTION_PATTERN, " "
    )
    words = array_prepend(
        regexp_extract_all(cleaned_text, lit(_WORD_PATTERN), 0), _DOCUMENT_SENTINEL
    )
    distinct_words = sort_array(
        array_except(words, lit([*stop_words, None]).cast("array<string>"))
    )
    tokenised_df = scratch_table(df.withColumn("_words", distinct_words).drop(text_col))
    # Deduplicate documents, since copies add no information about the topics.
    docs = scratch_table(
        tokenised_df.select("_words")
        .distinct()
        .withColumn("text", monotonically_increasing_id())
    )
    tokens = docs.select(
        "text", explode("_words").alias("word"), (size("_words") ** -0.5).alias("x")
    )
    vocabulary = (
        tokens.groupBy("word")
        .count()
        .where((col("count") > 1) | ~_is_word())
        .select("word")
    )
    tokens = checkpoint_with_metrics(
        join_lookup(tokens, vocabulary, ["word"], "left_semi"),
        scratch_table,
        n=count_if(~_is_word()),
    )

    weights = _compute_anchor_weights(
        tokens.frame.where(_is_word()), tokens.metrics["n"] or 1, n_topics
    )
    prev_log_likelihood = -np.inf
    for _ in range(max_refits):
        counts = _count_topic_words(
            _assign_topics(tokens.frame, weights, n_topics), n_topics
        )
        weights = _log_probabilities(counts)
        log_likelihood = _log_likelihood(counts)
        if abs(log_likelihood - prev_log_likelihood) <= tolerance * tokens.n_rows:
            break
        prev_log_likelihood = log_likelihood
    else:
        raise ConvergenceError(f"The topics had not settled after {max_refits} refits.")

    probability = expr(
        "1 / aggregate(v, 0D, (total, score) -> total + exp(score - array_max(v)))"
    )
    assignments = _assign_topics(tokens.frame, weights, n_topics).select(
        "text", "topic_id", probability.alias("topic_probability")
    )
    doc_topics = assignments.join(
        broadcast(write_and_read_zone(_describe_topics(counts), path)), "topic_id"
    ).join(docs, "text")
    return join_lookup(tokenised_df, doc_topics.drop("text"), ["_words"]).drop("_words")


def _is_word() -> Column:
    return col("word") != _DOCUMENT_SENTINEL


def _array_expr(exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")


def _compute_anchor_weights(tokens: DataFrame, n_docs: int, n_topics: int) -> Measured:
    """Project each word's embedding onto the embedding of each topic's anchor word.

    Anchors are chosen greedily for strong co-occurrence patterns that differ from those of earlier anchors.
    """
    embeddings = _compute_word_embeddings(tokens, n_docs, n_topics)
    norm_sql = "(1e-300 + sqrt(aggregate(v, 0D, (total, x) -> total + x * x)))"
    projections = []
    for _ in range(n_topics if embeddings.n_rows else 0):
        anchor_score = array_min(
            _array_expr([norm_sql, *(f"{norm_sql} - {proj}" for proj in projections)])
        )
        anchor = np.array(
            embeddings.frame.orderBy(anchor_score.desc(), "word").first().v
        )
        projections.append(_dot_product_sql(anchor / (np.linalg.norm(anchor) or 1)))
    return embeddings.derive(
        embeddings.frame.withColumn("v", _array_expr(projections or ["0D"] * n_topics))
    )


def _compute_word_embeddings(tokens: DataFrame, n_docs: int, n_topics: int) -> Measured:
    """Embed each word by reducing its covariances with all other words to ``n_topics`` leading components.

    Uses subspace iteration (Halko et al., 2011). Each iteration aggregates vectors by document and then
    by word, so word pairs are never materialised.
    """
    dims = range(2 * n_topics + 4)
    lower_indices = np.tril_indices(len(dims))
    means = _array_expr(f"coalesce(sum(mass * v[{i}]), 0) / {n_docs}" for i in dims)
    word_variance = expr(f"sum(x * x) - power(sum(x), 2) / {n_docs} AS own")
    word_stats = tokens.groupBy("word").agg(F.sum("x").alias("mass"), word_variance)
    vectors = checkpoint_with_metrics(
        word_stats.withColumn("v", _array_expr(f"hash(word, {i}) / 2e9" for i in dims)),
        means=means,
    )
    transform = np.eye(len(dims))
    for steps_left in reversed(range(_POWER_ITERATIONS)):
        by_doc = join_lookup(
            tokens, vectors.derive(vectors.frame.select("word", "v")), ["word"]
        ).groupBy("text")
        doc_sums = by_doc.agg(
            _array_expr(f"sum(x * v[{i}])" for i in dims).alias("total"),
            collect_list(struct("word", "x")).alias("uses"),
        )
        by_word = doc_sums.select("total", inline("uses")).groupBy("word")
        word_sums = by_word.agg(
            _array_expr(f"sum(x * total[{i}])" for i in dims).alias("total")
        )
        centre = (vectors.metrics["means"] @ transform).tolist()
        next_vector = _array_expr(
            f"total[{i}] - mass * {centre[i]!r}D - own * v[{i}]" for i in dims
        )
        # These inner products orthonormalise the next vectors. On the last iteration, they rank the components.
        left_col = "v" if steps_left else "before"
        products = _array_expr(
            f"coalesce(sum({left_col}[{i}] * v[{j}]), 0)"
            for i, j in zip(*lower_indices)
        )
        updated_df = word_sums.join(vectors.frame, "word").withColumns(
            {"v": next_vector, "before": col("v")}
        )
        vectors = checkpoint_with_metrics(
            updated_df.drop("total"), scratch_table, means=means, products=products
        )
        matrix = np.zeros_like(transform)
        matrix[lower_indices] = vectors.metrics["products"]
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        if steps_left:
            transform = eigenvectors / np.sqrt(
                np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
            )
        else:
            transform = (eigenvectors * (eigenvalues > 0))[:, -n_topics:]
        projected = _array_expr(map(_dot_product_sql, transform.T)).alias("v")
        vectors = vectors.derive(vectors.frame.select("word", "mass", "own", projected))
    return vectors


def _dot_product_sql(direction: np.ndarray) -> str:
    """Return SQL for the dot product of column ``v`` and ``direction``."""
    return f"({' + '.join(f'v[{i}] * {weight!r}D' for i, weight in enumerate(direction.tolist()))})"


def _assign_topics(tokens: DataFrame, weights: Measured, n_topics: int) -> DataFrame:
    """Return each document's words, topic scores ``v`` (summed word weights) and highest-scoring topic."""
    scores = _array_expr(f"coalesce(sum(v[{topic}]), 0)" for topic in range(n_topics))
    return (
        join_lookup(tokens, weights, ["word"])
        .groupBy("text")
        .agg(scores.alias("v"), collect_list("word").alias("words"))
        .withColumn("topic_id", expr("int(array_position(v, array_max(v))) - 1"))
    )


def _count_topic_words(assignments: DataFrame, n_topics: int) -> Measured:
    topics = range(n_topics)
    is_word = f"word <> '{_DOCUMENT_SENTINEL}'"
    by_word = assignments.select("topic_id", explode("words").alias("word")).groupBy(
        "word"
    )
    return checkpoint_with_metrics(
        by_word.agg(
            _array_expr(f"count_if(topic_id = {topic})" for topic in topics).alias("n")
        ),
        scratch_table,
        words=_array_expr(
            f"coalesce(sum(if({is_word}, n[{topic}], 0)), 0)" for topic in topics
        ),
        spread=expr(
            "coalesce(sum(aggregate(n, 0D, (total, k) -> total + k * ln(k + 1))), 0)"
        ),
    )


def _log_totals(counts: Measured) -> np.ndarray:
    """Return the log of each topic's total word count, with Laplace smoothing for rare words."""
    return np.log1p(np.array(counts.metrics["words"]) + counts.n_rows)


def _log_likelihood(counts: Measured) -> float:
    """Return the log-likelihood of the documents under their current topics, up to a constant."""
    return counts.metrics["spread"] - np.dot(
        counts.metrics["words"], _log_totals(counts)
    )


def _log_probabilities(counts: Measured) -> Measured:
    log_totals = lit(_log_totals(counts).tolist())
    log_probs = zip_with(
        "n",
        log_totals,
        lambda n, total: log1p(n) - when(_is_word(), total).otherwise(0),
    )
    return counts.derive(counts.frame.select("word", log_probs.alias("v")))


def _describe_topics(counts: Measured) -> DataFrame:
    """Return each topic's top words, favouring those that are both frequent in it and specific to it."""
    log_mean_prob = expr(
        "ln(aggregate(v, 0D, (total, chance) -> total + exp(chance)) / size(v))"
    )
    log_probs = _log_probabilities(counts).frame.select(
        "word", log_mean_prob.alias("usual"), posexplode("v")
    )
    relevance = when(_is_word(), exp("col") * (col("col") - col("usual")))
    rank = row_number().over(
        Window.partitionBy("pos").orderBy(relevance.desc(), "word")
    )
    top_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        log_probs.withColumn("rank", rank)
        .where(col("rank") <= _WORDS_PER_TOPIC)
        .groupBy(col("pos").alias("topic_id"))
        .agg(trim(array_join(top_words, " ")).alias("topic_words"))
    )
