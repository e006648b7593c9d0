"""Derive sentence-level toxicity labels from text-level labels.

Every sentence of a clean text is clean, but so are most sentences of a toxic text. A sentence is labelled toxic
if it has a word whose character n-grams occur almost only in toxic texts, or if it is its text's top candidate.
"""

import re
from array import array
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, product

import numpy as np

from searoom.llm.arrays import changes, mix64

MAX_WORD_CHARS = 24

_SENTENCE_END = re.compile(r"[.!?]\s+|\n")
_PUNCTUATION = re.compile(r"[^\w\s]+")
_SPELLED_OUT = re.compile(r" \w \w(?: \w\b)+")
_NGRAM_LENGTHS = (4, 6)
# Minimum and typical ratio of a toxic word's frequency in toxic texts to its frequency in clean texts.
_MIN_ODDS_RATIO, _USUAL_ODDS_RATIO = 10, 100
# A ratio up to this value can arise by chance, e.g. from an uneven mix of languages.
_CHANCE_ODDS_RATIO = 3


def words_of(text: str) -> list[str]:
    """Tokenize into lowercase words without punctuation, merging s p a c e d letters into one word."""
    normalized = _PUNCTUATION.sub(
        "", f" {text}".lower().replace("_", "").replace("\n", "  ")
    )
    return _SPELLED_OUT.sub(
        lambda match: " " + match[0].replace(" ", ""), normalized
    ).split()


def split_long_word(word: str) -> list[str]:
    """Split a word into overlapping spans of at most `MAX_WORD_CHARS`. A short word gives a single span."""
    step = MAX_WORD_CHARS // 2
    return [
        word[start : start + MAX_WORD_CHARS]
        for start in range(0, max(len(word) - step, 1), step)
    ]


@dataclass(frozen=True)
class Sentences:
    """A tokenized corpus as parallel arrays of each token's vocabulary, sentence and text index and text label."""

    vocabulary: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    in_toxic_text: np.ndarray

    @classmethod
    def of(cls, examples: list[tuple[int, str]]) -> "Sentences":
        """Split (label, text) pairs into sentences and tokenize them."""
        word_to_id = defaultdict(count().__next__)
        word_ids = array("q")
        sentence_lengths = []
        text_ids = []
        for text_id, (_, text) in enumerate(examples):
            for words in filter(None, map(words_of, _SENTENCE_END.split(text))):
                if max(map(len, words)) > MAX_WORD_CHARS:
                    words = [span for word in words for span in split_long_word(word)]
                word_ids.extend(map(word_to_id.__getitem__, words))
                sentence_lengths.append(len(words))
                text_ids.append(text_id)
        sentence = np.repeat(
            np.arange(len(sentence_lengths), dtype=np.int32), sentence_lengths
        )
        text = np.array(text_ids, np.int32)[sentence]
        is_toxic = np.array([label == 1 for label, _ in examples], bool)
        return cls(
            np.array(list(word_to_id), object),
            np.asarray(word_ids),
            sentence,
            text,
            is_toxic[text],
        )

    def strongest(
        self, groups: np.ndarray, mask: np.ndarray, word_scores: np.ndarray
    ) -> np.ndarray:
        """Return the index of the highest-scoring token in each group, among those selected by `mask`."""
        indices = np.flatnonzero(mask)
        indices = indices[
            np.lexsort((-word_scores[self.word[indices]], groups[indices]))
        ]
        return indices[changes(groups[indices])]


@dataclass(frozen=True)
class SentenceLabels:
    """Weak labels. `suspects` flags tokens that may make their sentence toxic; other fields are per vocabulary word."""

    suspects: np.ndarray
    suspicion: np.ndarray
    is_clean: np.ndarray


def label_sentences(sentences: Sentences) -> SentenceLabels:
    """Label the toxic sentences. Requires tokens from both toxic and clean texts."""
    word_ids = sentences.word
    is_toxic = sentences.in_toxic_text
    vocab_size = len(sentences.vocabulary)
    odds = is_toxic.sum() / (~is_toxic).sum()
    n_toxic, n_clean = (
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )
    # Ignore a word's n-gram score if its own counts suggest that it is clean.
    scores = np.where(
        _log_likelihood_ratio(n_toxic, n_clean, odds) > 0,
        _score_words(sentences, odds),
        0,
    )
    # Correct for multiple testing: in a vocabulary of this size, no word should reach the threshold by chance.
    is_significant = scores > np.log(vocab_size)
    is_clean = ~is_significant & ~_is_toxic_specific(n_toxic, n_clean, odds)
    is_candidate = is_toxic & ~is_clean[word_ids]
    top_tokens = sentences.strongest(sentences.text, is_candidate, scores)
    selected = np.union1d(
        sentences.sentence[top_tokens],
        sentences.sentence[is_candidate & is_significant[word_ids]],
    )
    return SentenceLabels(
        is_candidate & np.isin(sentences.sentence, selected), scores, is_clean
    )


def _score_words(sentences: Sentences, odds: float) -> np.ndarray:
    """Score each word by the highest log-likelihood ratio among its toxic-specific character n-grams."""
    word_ids = sentences.word
    is_toxic = sentences.in_toxic_text
    size = len(sentences.vocabulary)
    freqs = [
        np.bincount(ids, minlength=size)
        for ids in (
            _has_unseen_neighbours(word_ids[is_toxic], size),
            word_ids[~is_toxic],
        )
    ]
    padded = "".join(f" {word} " for word in sentences.vocabulary).encode("utf-32-le")
    code_points = np.frombuffer(padded, "<u4")
    char_to_word = np.repeat(
        np.arange(size, dtype=np.int32),
        [len(word) + 2 for word in sentences.vocabulary],
    )
    scores = np.zeros(size)
    # Equal n-grams share their first character, so bucket on it and count one bucket at a time to save memory.
    for length, bucket in product(_NGRAM_LENGTHS, range(16)):
        starts = np.flatnonzero(code_points[: 1 - length] % 16 == bucket)
        starts = starts[char_to_word[starts] == char_to_word[starts + length - 1]]
        ngrams = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            ngrams = mix64(ngrams + code_points[starts + offset])
        ngrams = np.unique(ngrams, return_inverse=True)[1]
        n_toxic, n_clean = (
            np.bincount(ngrams, counts[char_to_word[starts]]) for counts in freqs
        )
        ratio = _log_likelihood_ratio(n_toxic, n_clean, odds)
        np.maximum.at(
            scores,
            char_to_word[starts],
            np.where(_is_toxic_specific(n_toxic, n_clean, odds), ratio, 0)[ngrams],
        )
    return scores


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the counts under the toxic-word hypothesis versus chance."""
    p_chance, p_toxic = (
        ratio * odds / (1 + ratio * odds)
        for ratio in (_CHANCE_ODDS_RATIO, _USUAL_ODDS_RATIO)
    )
    return n_toxic * np.log(p_toxic / p_chance) + n_clean * np.log(
        (1 - p_toxic) / (1 - p_chance)
    )


def _is_toxic_specific(
    n_toxic: np.ndarray, n_clean: np.ndarray, odds: float
) -> np.ndarray:
    return n_toxic >= _MIN_ODDS_RATIO * odds * n_clean


def _has_unseen_neighbours(word_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the tokens whose left and right bigrams are both new, so near-duplicates do not inflate counts."""
    is_new = np.zeros(len(word_ids) + 1, bool)
    is_new[[0, -1]] = True
    is_new[
        np.unique(word_ids[:-1] * vocab_size + word_ids[1:], return_index=True)[1] + 1
    ] = True
    return word_ids[is_new[:-1] & is_new[1:]]
