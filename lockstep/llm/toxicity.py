"""Grade document toxicity with ordinal regression on words and word stems."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.sql import aliased_exprs
from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    extract_letters,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    mix64,
)
from lockstep.llm.frames import (
    TEXT,
    flat_map_batches,
    hash_sample,
    with_computed_columns,
)
from lockstep.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_cumulative_link,
)
from lockstep.options import require
from lockstep.sources.workspace import staged

_STEM_LENGTHS = (3, 5, 7)
_SCORE_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SeverityOptions:
    """Training options for the severity model.

    Attributes:
        levels: Number of grades, starting at 0 for non-toxic.
        sample_documents: Maximum number of labelled training documents. Bounds the size of the sparse training matrix.
        min_lift: Minimum ratio of a candidate term's frequency in toxic documents to that in non-toxic ones.
        l1, l2: L1 and L2 regularisation strengths.
    """

    levels: int = 4
    sample_documents: int = 20_000
    min_lift: float = 3.0
    l1: float = 1.0
    l2: float = 0.05

    def __post_init__(self) -> None:
        require(self.levels >= 2, "levels must be at least 2")
        require(self.sample_documents >= 1, "sample_documents must be at least 1")


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: term hashes, weights (one per term, then one for text length) and grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        """Return the prediction columns documented in `score_toxicity`."""
        scores = _build_features(*_term_counts(texts, self.terms)).times(self.weights)
        exceedance_probs = compute_exceedance_probabilities(scores, self.thresholds)
        return {
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1),
            "p_toxic": exceedance_probs[:, 0],
            "toxic": exceedance_probs[:, 0] > 0.5,
        }


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, options: SeverityOptions = SeverityOptions()
) -> SeverityModel:
    """Fit the model to documents (doc_id, text) and their labels (doc_id, grade).

    Null and negative grades are skipped, grades above the top level are clipped, and a document with several
    labels takes the highest. If the labels are binary, toxic documents are binned into the grades above 0 by
    quantiles of how often they use positively weighted terms. Documents with equal counts get the same grade,
    the lower one if they fall on a bin boundary. Without toxic examples, the model always predicts
    non-toxic.

    All terms that meet `min_lift` are fitted. L1 regularisation zeroes most weights, and those terms are pruned.
    """
    sample = _sample_labelled_texts(docs, labels, options)
    terms = _select_terms_by_lift(sample, options)

    def vectorize_batch(texts: pa.Array) -> dict:
        term_counts, word_counts = _term_counts(texts, terms)
        row_offsets = np.searchsorted(term_counts.rows, np.arange(len(texts) + 1))
        entries = {"columns": term_counts.columns, "counts": term_counts.values}
        return {"words": word_counts} | {
            name: pa.ListArray.from_arrays(row_offsets, array)
            for name, array in entries.items()
        }

    vectorized = with_computed_columns(
        sample, vectorize_batch, "words long, columns array<int>, counts array<int>"
    )
    table = (
        vectorized.drop("text")
        .toArrow()
        .sort_by([("lot", "ascending"), ("grade", "ascending")])
    )
    rows = counts_to_run_ids(pc.list_value_length(table["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
    )
    term_counts = SparseMatrix(rows, columns, values, (len(table), len(terms)))
    features = _build_features(term_counts, table["words"].to_numpy())
    grades = table["grade"].to_numpy().copy()

    if not grades.any():
        return SeverityModel(
            terms, np.zeros(features.shape[1]), np.full(options.levels - 1, np.inf)
        )
    if grades.max() == 1 and options.levels > 2:
        weights, _ = fit_cumulative_link(features, grades, 2, options.l1, options.l2)
        toxic_term_counts = term_counts.times(weights[:-1] > 0)[grades > 0]
        grades[grades > 0] += np.searchsorted(
            np.quantile(toxic_term_counts, np.linspace(0, 1, options.levels)[1:-1]),
            toxic_term_counts,
        )
    weights, thresholds = fit_cumulative_link(
        features, grades, options.levels, options.l1, options.l2
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return SeverityModel(
        terms[nonzero_indices], weights[[*nonzero_indices, -1]], thresholds
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the full ``text`` and add ``expected_severity``, the median ``grade``, ``p_toxic`` and ``toxic``.

    A text is toxic if the probability of a grade above 0 exceeds 0.5. Null text is scored as an empty string,
    which has no terms. Rows, including duplicates, are scored independently, without a shuffle.
    Output columns overwrite columns of the same name, other columns are preserved, and empty input gives empty output.
    """
    schema = "expected_severity double, grade int, p_toxic double, toxic boolean"
    return with_computed_columns(
        docs, model.predict, schema, slice_size=_SCORE_BATCH_BYTES
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and hash of every alphabetic word and stem, and each document's word count."""
    codes, offsets = extract_letters(texts)
    starts, ends = np.flatnonzero(np.diff(codes != 0)).reshape(-1, 2).T + 1
    char_positions = concat_ranges(np.zeros_like(starts), ends - starts).view(np.uint64)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(char_positions * GOLDEN_RATIO_64 + codes[codes != 0])),
        ]
    )
    word_offsets = counts_to_offsets(ends - starts)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    doc_indices = [counts_to_run_ids(word_counts)]
    hashes = [np.diff(prefix_sums[word_offsets]) + GOLDEN_RATIO_64]
    for stem_length in _STEM_LENGTHS:
        eligible_words = np.flatnonzero(ends - starts >= stem_length)
        doc_indices.append(doc_indices[0][eligible_words])
        hashes.append(
            prefix_sums[word_offsets[eligible_words] + stem_length]
            - prefix_sums[word_offsets[eligible_words]]
        )
    return (
        np.concatenate(doc_indices),
        np.concatenate(hashes).view(np.int64),
        word_counts,
    )


def _term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[SparseMatrix, np.ndarray]:
    """Return the document-term count matrix for `terms` and each document's word count."""
    doc_indices, hashes, word_counts = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        doc_indices[columns >= 0] * len(terms) + columns[columns >= 0],
        return_counts=True,
    )
    return (
        SparseMatrix(
            *np.divmod(flat_indices, len(terms)), counts, (len(texts), len(terms))
        ),
        word_counts,
    )


def _build_features(term_counts: SparseMatrix, word_counts: np.ndarray) -> SparseMatrix:
    """Log-scale the term counts and append a length feature, which controls for chance matches in long texts."""
    num_docs, num_terms = term_counts.shape
    return SparseMatrix(
        np.concatenate([term_counts.rows, np.arange(num_docs)]),
        np.concatenate([term_counts.columns, np.full(num_docs, num_terms)]),
        np.concatenate([np.log1p(term_counts.values), np.log1p(word_counts / 1000)]),
        (num_docs, num_terms + 1),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, options: SeverityOptions
) -> DataFrame:
    """Sample up to `sample_documents` distinct texts, with their ``grade`` and the hash sort key ``lot``."""
    max_grade_expr = f"int(least(max(grade), {options.levels - 1}))"
    grades = (
        labels.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(*aliased_exprs(grade=max_grade_expr))
    )
    sampled_grades = hash_sample(
        grades.join(docs.select("doc_id"), "doc_id", "semi"),
        "doc_id",
        options.sample_documents,
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_grades), "doc_id")
    )
    return staged(
        texts.groupBy("text").agg(
            *aliased_exprs(grade="max(grade)", lot="xxhash64(text)")
        )
    )


def _select_terms_by_lift(sample: DataFrame, options: SeverityOptions) -> np.ndarray:
    """Return the hashes of all terms that occur in at least two toxic documents and meet `min_lift`."""

    def count_doc_frequencies(texts: pa.Array, is_toxic: pa.Array) -> dict:
        doc_indices, hashes, _ = _extract_terms(texts)
        encoded = pa.array(hashes).dictionary_encode()
        term_indices, doc_indices = np.divmod(
            distinct(encoded.indices.to_numpy() * np.int64(len(texts)) + doc_indices),
            len(texts),
        )
        toxic_counts = np.bincount(
            term_indices, is_toxic.to_numpy(zero_copy_only=False)[doc_indices]
        ).astype(np.int64)
        return {
            "term": encoded.dictionary,
            "toxic": toxic_counts,
            "harmless": np.bincount(term_indices) - toxic_counts,
        }

    num_toxic, num_harmless = sample.agg(
        *aliased_exprs(
            toxic="count_if(grade > 0) + 1", harmless="count_if(grade = 0) + 1"
        )
    ).first()
    doc_frequencies = flat_map_batches(
        sample,
        count_doc_frequencies,
        "term long, toxic long, harmless long",
        [TEXT, "grade > 0"],
    )
    doc_frequencies = doc_frequencies.groupBy("term").agg(
        *aliased_exprs(toxic="sum(toxic)", harmless="sum(harmless)")
    )
    selected_terms = doc_frequencies.filter(
        f"toxic > 1 AND toxic / {num_toxic} >= {options.min_lift} * harmless / {num_harmless}"
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())
