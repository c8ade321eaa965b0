"""The log-odds that a word comes from a toxic document, under a hierarchy of Dirichlet priors.

A word's shortest stem is shrunk towards the corpus, a longer stem towards that one, and the word
towards its stems. So a rare word is neutral, unless it is a form of something toxic, and a common
harmless word escapes its toxic stem. A term counts only a few times per document, and is neutral
unless its odds are significantly more than topic or language could explain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    is_run_start,
    group_indices_by_hash,
    lookup_sorted,
    parent_indices,
)
from daybook.llm.texts import Words, iter_chunk_slices
from daybook.scratch import materialize

MAX_TERMS = 200_000

_STEM_BYTES = (4, 5)
_MAX_COUNT_PER_DOCUMENT = 6
# The weight of a prior, in occurrences.
_PRIOR_STRENGTH = 2.0
# A term counts from this log-likelihood ratio against odds of so many times the average.
_SIGNIFICANT, _INNOCENT_ODDS = 5.0, 3.0
# Each level sees the same occurrences again, which must not add up to certainty.
_MAX_PROBABILITY = 0.9999
_COUNT_CHUNK_BYTES = 4 * 2**20


def tokens(texts: pa.Array) -> Words:
    """The lower-cased runs of letters and digits. Lowering keeps every code point in its place."""
    return Words.of(pc.utf8_lower(texts), _is_letter_or_digit)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """ASCII letters and digits, and all other characters but U+0080 to U+00BF and U+2000 to U+2FFF: signs, mostly."""
    inside = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        inside[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return inside


def _terms(words: Words) -> list[np.ndarray]:
    """The hashes of each word's stems, shortest first, and of the word. A short word differs from its stems."""
    return [
        (words.hashes(length) + level).view(np.int64)
        for level, length in enumerate([*_STEM_BYTES, None])
    ]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of `terms`, their counts in `toxic` and `clean` examples, and the toxic `share` of all words."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float

    def log_odds(
        self, words: Words, own_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """For each word, its log-odds of being toxic less those of the average word.

        Texts that the lexicon was counted on come with their `own_labels` and are left out of the counts.
        """
        shares = np.full(len(words.starts), self.share)
        for terms in _terms(words):
            listed, places = lookup_sorted(self.terms, terms)
            toxic = self.toxic[places]
            clean = self.clean[places]
            prior = shares[listed]
            if own_labels is not None:
                text = parent_indices(words.offsets)[listed]
                _, pair, repeats = np.unique(
                    text * len(self.terms) + places,
                    return_inverse=True,
                    return_counts=True,
                )
                own = np.minimum(repeats, _MAX_COUNT_PER_DOCUMENT)[pair]
                toxic = toxic - own * own_labels[text]
                clean = clean - own * (1 - own_labels[text])
            counts = (prior != self.share) | (
                _log_likelihood_ratio(toxic, clean, self.share) >= _SIGNIFICANT
            )
            posterior = (toxic + _PRIOR_STRENGTH * prior) / (
                toxic + clean + _PRIOR_STRENGTH
            )
            shares[listed] = np.where(
                counts, np.minimum(posterior, _MAX_PROBABILITY), prior
            )
        return np.log(shares * (1 - self.share) / ((1 - shares) * self.share))


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, share: float
) -> np.ndarray:
    """The log-likelihood ratio of a term's toxic share against the highest innocent one, or 0 if it is not above."""
    innocent = _INNOCENT_ODDS * share / (1 - share + _INNOCENT_ODDS * share)
    total = np.maximum(toxic + clean, 1)
    ratio = toxic * np.log(np.maximum(toxic, 1) / (total * innocent))
    ratio += clean * np.log(np.maximum(clean, 1) / (total * (1 - innocent)))
    return np.where(toxic > total * innocent, ratio, 0.0)


def build_lexicon(examples: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Count the terms of `examples`, which have a `text` and a `label`.

    The lexicon holds the `max_terms` most significant terms, and as many of the commonest relatives
    of significant stems. Terms that would be significant without one of their clean examples are
    included, so that any example can be left out.
    """
    counts = (
        examples.select("text", "label")
        .mapInArrow(
            _count_terms,
            "term long, root long, is_word boolean, toxic long, clean long",
        )
        .groupBy("term", "root", "is_word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    counts = materialize(counts, "terms")
    toxic, clean = (
        counts.filter("is_word")
        .select(F.zeroifnull(F.sum("toxic")), F.zeroifnull(F.sum("clean")))
        .first()
    )
    share = (toxic + 1) / (toxic + clean + 2)

    @F.arrow_udf("double")
    def excess(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihood_ratio(
                toxic.to_numpy(),
                np.maximum(clean.to_numpy() - _MAX_COUNT_PER_DOCUMENT, 0),
                share,
            )
        )

    significant = (
        counts.filter("toxic > 0")
        # Otherwise the filter gets its own copy of the function, and each task a second Python worker.
        .withColumn("excess", excess.asNondeterministic()("toxic", "clean"))
        .filter(F.col("excess") >= _SIGNIFICANT)
        .orderBy(F.desc("excess"), "term")
        .limit(max_terms)
        .drop("excess")
    )
    relatives = (
        counts.join(
            F.broadcast(significant.filter(~F.col("is_word")).select("root")),
            "root",
            "left_semi",
        )
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), "term")
        .limit(max_terms)
    )
    listed = significant.unionByName(relatives).toArrow()
    terms, rows = np.unique(listed["term"].to_numpy(), return_index=True)
    return Lexicon(
        terms, listed["toxic"].to_numpy()[rows], listed["clean"].to_numpy()[rows], share
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term's counts in toxic and in clean texts, summed per chunk, with its shortest stem as its `root`."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
            words = tokens(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()
            text = parent_indices(words.offsets)
            levels = _terms(words)
            for terms in levels:
                places = group_indices_by_hash(terms.view(np.uint64))
                in_new_text = np.flatnonzero(is_run_start(terms[places], text[places]))
                repeats = np.minimum(
                    np.diff(in_new_text, append=len(places)), _MAX_COUNT_PER_DOCUMENT
                )
                places = places[in_new_text]
                firsts = np.flatnonzero(is_run_start(terms[places]))
                yield pa.record_batch(
                    {
                        "term": terms[places[firsts]],
                        "root": levels[0][places[firsts]],
                        "is_word": np.full(len(firsts), terms is levels[-1]),
                        "toxic": np.add.reduceat(
                            repeats * labels[text[places]], firsts
                        ),
                        "clean": np.add.reduceat(
                            repeats * (1 - labels[text[places]]), firsts
                        ),
                    }
                )
