"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds of appearing in toxic rather than clean text. A linear scan finds
all segments whose score cannot be improved by extending or trimming them, so a short insult in a
long text is not averaged out. Segment scores in clean text follow an extreme-value distribution,
which is used to test segments for significance and combine their evidence. Widely spaced insults
produce only weak segments, so the same distribution is also used to test whether a text contains
more bursts (dense runs of toxic words) than expected by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.examples import deduplicate_examples
from hazeline.llm.segments import (
    TAIL_START,
    ExtremeValueLaw,
    Segment,
    combined_surprisal,
    find_dense_segments,
    frequency_surprisal,
    find_maximal_segments,
)
from hazeline.llm.texts import (
    MARK,
    Texts,
    Words,
    slice_by_bytes,
    make_text_udf,
    text_or_empty,
)
from hazeline.sources.scratch import temporary

TOXICITY_THRESHOLD = 0.5
MAX_TERMS = 100_000

# Words are truncated to 64 characters. A stem is the first 4 plus a marker that cannot occur in a word.
_WORD_LENGTH = 64
_STEM_LENGTH = 4
_STEM_MARK = "*"

# The prior on a term's toxic/clean split is a mixture of two Dirichlet distributions with equal
# concentration: nearly all terms are neutral, and a few multiply the odds of toxicity.
_PRIOR_STRENGTH = 60.0
_TOXIC_TERM_PRIOR = 1e-3
_TOXIC_TERM_ODDS = 200.0

# Added to a word's prior probability of being toxic when its stem occurs only in toxic texts. Unseen
# variants of an insult score high immediately, while a few clean examples clear a harmless word.
_INHERITED_SHARE = 0.5

# Neutral words must have a negative score, otherwise the whole text would form one segment.
_MIN_WORD_PENALTY = 1e-3

# A run of neutral words whose total penalty exceeds this separates two bursts of toxic words.
_MAX_BURST_DROP = 2.0

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_ASSESSMENT_SCHEMA = "score double, passages array<struct<start: int, length: int, log_odds: double, e_value: double>>"


def log_odds(
    toxic: np.ndarray,
    clean: np.ndarray,
    base_odds: float,
    toxic_prior: np.ndarray | float = _TOXIC_TERM_PRIOR,
) -> np.ndarray:
    """Estimate how much each term raises the log-odds of toxicity, given its toxic and clean document counts."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_evidence, means = [], []
    for weight, odds in (1 - toxic_prior, base_odds), (
        toxic_prior,
        base_odds * _TOXIC_TERM_ODDS,
    ):
        a = _PRIOR_STRENGTH * odds / (1 + odds)
        b = _PRIOR_STRENGTH / (1 + odds)
        log_evidence.append(
            np.log(weight)
            + log_gamma(toxic + a)
            + log_gamma(clean + b)
            - math.lgamma(a)
            - math.lgamma(b)
        )
        means.append((toxic + a) / (toxic + clean + _PRIOR_STRENGTH))
    mean = (np.exp(log_evidence - np.logaddexp(*log_evidence)) * means).sum(axis=0)
    return np.log(mean / (1 - mean) / base_odds)


def _to_lexicon_terms(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the stems and truncated words used as lexicon keys."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), _STEM_MARK, ""
    )
    return stems, pc.utf8_slice_codeunits(words, 0, _WORD_LENGTH)


def _extract_words(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words, with their start and end byte offsets."""
    starts, ends = texts.runs(texts.kinds() <= MARK)
    return texts.words_at(starts, ends).lower(), starts, ends


@dataclass(frozen=True)
class Lexicon:
    """Toxicity scores by term. An unlisted word falls back to its stem, then to the ``ordinary`` score.

    ``without[label]`` holds the leave-one-out scores, computed with one example of that label removed.
    """

    terms: pa.Array
    scores: np.ndarray
    without: np.ndarray
    ordinary: float

    def scan(
        self, words: Words, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, list[Segment], list[float]]]:
        """Yield the index, segments and burst scores of each text that contains a toxic word.

        If ``labels`` is given, use leave-one-out scores so that a text's label does not leak into its score.
        """
        scores = np.full(len(words.codes), self.ordinary)
        text_indices = words.owners()
        for terms in _to_lexicon_terms(words.vocabulary):
            entries = (
                pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[words.codes]
            )
            matched = np.flatnonzero(entries >= 0)
            entries = entries[matched]
            term_scores = (
                self.scores[entries]
                if labels is None
                else self.without[labels[text_indices[matched]], entries]
            )
            scores[matched] = np.where(
                term_scores >= TAIL_START, term_scores, self.ordinary
            )

        for text_idx in np.unique(text_indices[scores > 0]).tolist():
            start = words.offsets[text_idx]
            word_scores = scores[start : words.offsets[text_idx + 1]]
            prefix_sums = np.concatenate([[0], np.cumsum(word_scores)])
            hits = np.flatnonzero(word_scores > 0)
            positive_steps = list(
                zip(
                    (start + hits).tolist(),
                    prefix_sums[hits].tolist(),
                    prefix_sums[hits + 1].tolist(),
                )
            )
            yield text_idx, find_maximal_segments(positive_steps), [
                burst.score
                for burst in find_dense_segments(positive_steps, _MAX_BURST_DROP)
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration of their combined surprisal."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    max_e_value: float
    intercept: float
    slope: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's toxicity ``score`` (0 to 1) and its significant ``passages`` in order.

        Each passage has a zero-based ``start`` and a ``length`` in code points, plus its ``log_odds`` and
        ``e_value``. A long text with many scattered insults can score high without any significant passage.
        Null and empty texts have no passages and get the lowest score. Texts are never truncated, and
        the score depends only on the text, so identical texts get identical scores.
        """
        return make_text_udf(self._assess, _ASSESSMENT_SCHEMA)(text_or_empty(text))

    def _assess(self, batch: pa.Array) -> dict:
        texts = Texts.of(batch)
        words, starts, ends = _extract_words(texts)
        lengths = words.lengths
        evidence = np.zeros(len(batch))
        passages = [[] for _ in batch]
        for text_idx, segments, bursts in self.lexicon.scan(words):
            surprisals = _find_significant_segments(
                self.law,
                [segment.score for segment in segments],
                lengths[text_idx],
                self.max_e_value,
            )
            evidence[text_idx] = _compute_evidence(
                self.law, surprisals, bursts, lengths[text_idx]
            )
            text_start = texts.offsets[text_idx]
            char_offsets = text_start + np.flatnonzero(
                texts.data[text_start : texts.offsets[text_idx + 1]] & 0xC0 != 0x80
            )
            for segment_idx, surprisal in surprisals.items():
                first, last, score = segments[segment_idx]
                start, end = np.searchsorted(
                    char_offsets, [starts[first], ends[last]]
                ).tolist()
                passages[text_idx].append(
                    (start, end - start, score, math.exp(-surprisal))
                )
        scores = _sigmoid(self.intercept + self.slope * evidence)
        return {
            "score": scores,
            "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        }


def fit_toxicity(
    examples: DataFrame, max_terms: int = MAX_TERMS, max_e_value: float = 0.1
) -> ToxicityModel:
    """Fit a model on the bounded ``text`` and ``label`` sample from :func:`~.examples.sample_labelled_examples`.

    The lexicon holds up to ``max_terms`` informative terms, plus up to as many words sharing their stems.
    A passage is significant if a clean text of the same length is expected to contain at most
    ``max_e_value`` passages scoring at least as high. The null distribution and calibration are fitted
    on leave-one-out scores, after removing near-duplicate examples. If either class is missing, the
    model classifies nothing as toxic.
    """
    if not 0 < max_e_value < 1:
        raise ValueError("max_e_value lies between 0 and 1")
    with temporary(
        examples.select(text_or_empty("text").alias("text"), "label")
    ) as materialized:
        examples = deduplicate_examples(materialized)
        lexicon = _fit_lexicon(examples, max_terms)

        def scan_batch(texts: pa.Array, labels: pa.Array) -> dict:
            words = _extract_words(Texts.of(texts))[0]
            scores, bursts = [[] for _ in texts], [[] for _ in texts]
            for text_idx, segments, burst_scores in lexicon.scan(
                words, labels.to_numpy()
            ):
                scores[text_idx], bursts[text_idx] = [
                    segment.score for segment in segments
                ], burst_scores
            scores, bursts = (
                pa.array(lists, pa.list_(pa.float64())) for lists in (scores, bursts)
            )
            return {
                "label": labels,
                "n_words": words.lengths,
                "scores": scores,
                "bursts": bursts,
            }

        scanned = make_text_udf(
            scan_batch,
            "label int, n_words long, scores array<double>, bursts array<double>",
        )
        scanned = (
            examples.select(scanned("text", "label").alias("example"))
            .select("example.*")
            .toArrow()
        )

    clean = scanned.filter(pc.equal(scanned["label"], 0))
    null_dist = ExtremeValueLaw.fit(
        np.sort(pc.list_flatten(clean["scores"]).to_numpy()),
        clean["n_words"].to_numpy().sum(),
    )
    if len(clean) in (0, len(scanned)):
        return ToxicityModel(lexicon, null_dist, max_e_value, -math.inf, 0.0)
    rows = zip(*(scanned[name].to_pylist() for name in ("scores", "bursts", "n_words")))
    evidence = [
        _compute_evidence(
            null_dist,
            _find_significant_segments(null_dist, scores, n, max_e_value),
            bursts,
            n,
        )
        for scores, bursts, n in rows
    ]
    return ToxicityModel(
        lexicon,
        null_dist,
        max_e_value,
        *_fit_platt_scaling(np.array(evidence), scanned["label"].to_numpy()),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _find_significant_segments(
    null_dist: ExtremeValueLaw, scores: list[float], n_words: int, max_e_value: float
) -> dict[int, float]:
    """Return the surprisal of each significant segment in a text, keyed by segment index."""
    surprisals = enumerate(null_dist.surprise(score, n_words) for score in scores)
    return {
        segment_idx: surprisal
        for segment_idx, surprisal in surprisals
        if surprisal >= -math.log(max_e_value)
    }


def _compute_evidence(
    null_dist: ExtremeValueLaw,
    surprisals: dict[int, float],
    bursts: list[float],
    n_words: int,
) -> float:
    """Return log1p of the combined segment surprisal or the burst frequency surprisal, whichever is larger."""
    burst_surprisal = frequency_surprisal(
        null_dist.surprise(score, n_words) for score in bursts
    )
    return math.log1p(
        max(combined_surprisal(list(surprisals.values())), burst_surprisal)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean document counts per term. A stem is counted once per distinct word.

    Repeats of a word within a text are ignored because they add no evidence.
    """
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            words = _extract_words(Texts.of(batch["text"][rows]))[0]
            text_indices, codes, _ = words.bags()
            toxic = np.bincount(
                codes[batch["label"].to_numpy()[rows][text_indices] == 1],
                minlength=len(words.vocabulary),
            )
            for terms in _to_lexicon_terms(words.vocabulary):
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic, "clean": np.bincount(codes) - toxic}
                )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    counts = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    ).groupBy("term")
    with temporary(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ) as counts:
        total_toxic, total_clean = (
            1 + (total or 0)
            for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
        )
        base_odds = total_toxic / total_clean
        selected = _select_informative_terms(counts, base_odds, max_terms)

    terms = selected["term"].combine_chunks()
    toxic = selected["toxic"].to_numpy()
    clean = selected["clean"].to_numpy()
    scores = _term_scores(terms, toxic, clean, base_odds)
    leave_one_out_counts = (toxic, np.maximum(clean - 1, 0)), (
        np.maximum(toxic - 1, 0),
        clean,
    )
    leave_one_out_scores = np.stack(
        [
            _term_scores(terms, *class_counts, base_odds)
            for class_counts in leave_one_out_counts
        ]
    )
    # The totals count every occurrence twice: once for the word and once for its stem.
    is_toxic_word = (scores >= TAIL_START) & ~_is_stem(terms)
    neutral_score = math.log(
        (1 - 2 * toxic[is_toxic_word].sum() / total_toxic)
        / (1 - 2 * clean[is_toxic_word].sum() / total_clean)
    )
    return Lexicon(
        terms, scores, leave_one_out_scores, min(neutral_score, -_MIN_WORD_PENALTY)
    )


def _is_stem(terms: pa.Array) -> np.ndarray:
    return pc.ends_with(terms, _STEM_MARK).to_numpy(zero_copy_only=False)


def _select_informative_terms(
    counts: DataFrame, base_odds: float, max_terms: int
) -> pa.Table:
    """Collect counts for the terms most indicative of toxicity and the most frequent words with a selected stem."""
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = counts.filter((toxic > 1) & (toxic > 2 * base_odds * (clean - 1)))
    candidates = (
        candidates.orderBy((base_odds * clean - toxic) / F.sqrt(toxic + clean), "term")
        .limit(max_terms)
        .toArrow()
    )
    best_case_scores = log_odds(
        candidates["toxic"].to_numpy(),
        np.maximum(candidates["clean"].to_numpy() - 1, 0),
        base_odds,
    )
    informative = candidates.filter(best_case_scores >= TAIL_START)

    stems = informative["term"].filter(_is_stem(informative["term"])).to_pylist()
    variants = counts.filter(
        F.concat(F.substring("term", 1, _STEM_LENGTH), F.lit(_STEM_MARK)).isin(stems)
    )
    variants = variants.orderBy(-(toxic + clean), "term").limit(max_terms).toArrow()
    return pa.concat_tables(
        [
            informative,
            variants.filter(pc.invert(pc.is_in(variants["term"], informative["term"]))),
        ]
    )


def _term_scores(
    terms: pa.Array, toxic: np.ndarray, clean: np.ndarray, base_odds: float
) -> np.ndarray:
    """Compute each word's log-odds using a prior derived from its stem. Stems are scored as unseen words."""
    lift = np.exp(log_odds(toxic, clean, base_odds))
    purity = np.maximum(base_odds * (lift - 1) / (1 + base_odds * lift), 0)
    stem_indices = (
        pc.index_in(_to_lexicon_terms(terms)[0], terms).fill_null(-1).to_numpy()
    )
    is_word = ~_is_stem(terms)
    priors = _TOXIC_TERM_PRIOR + _INHERITED_SHARE * np.append(purity, 0)[stem_indices]
    return log_odds(toxic * is_word, clean * is_word, base_odds, priors)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, using Platt's (1999) soft targets to handle perfect separation."""
    order = np.lexsort((labels, evidence))
    n_toxic = labels.sum()
    targets = np.where(
        labels[order] == 1,
        (n_toxic + 1) / (n_toxic + 2),
        1 / (len(labels) - n_toxic + 2),
    )
    inputs = np.stack([np.ones(len(labels)), evidence[order]])
    weights = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        probs = _sigmoid(weights @ inputs)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + ridge * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(hessian, inputs @ (probs - targets) + ridge * weights),
            -2,
            2,
        )
    return float(weights[0]), max(float(weights[1]), 0.0)
