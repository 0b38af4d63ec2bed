"""Pure-Python reference implementation of keyword extraction and sentiment scoring for one text."""

import math
import random
import statistics
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping

import regex

from tests.support.tables import LEMMAS, LEXICON, STOP_WORDS
from threadpulse.settings import DEFAULT_SETTINGS, Settings

VOCABULARY = (
    "cat cats Cat NASA good better bad loved really slightly never not very the of and a 42 3rd "
    "garden Garden río Ölfeld ½ x"
).split()
SEPARATORS = [" "] * 12 + [
    ", ",
    ". ",
    "! ",
    "\n",
    " (",
    ") ",
    " - ",
    "'",
    "... ",
    " . ",
    "\t",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate repetitive text that exercises term counts, ties and interior stop words."""
    return "".join(
        rng.choice(VOCABULARY) + rng.choice(SEPARATORS) for _ in range(n_words)
    )


Text = str | list[str]


def split_sentence_into_chunks(
    sent_id: int, sentence: str
) -> list[list[tuple[int, int, str]]]:
    chunks, pos = [[]], 0
    for raw_token in regex.findall(r"[^ \t-\r]+", sentence):
        word = raw_token.strip("()?!.,")
        if not word or not raw_token.startswith(word):
            chunks.append([])
        if word:
            chunks[-1].append((sent_id, pos, word))
            pos += 1
        if not raw_token.endswith(word):
            chunks.append([])
    return chunks


def split_into_chunks(text: Text) -> tuple[list[list[tuple[int, int, str]]], int]:
    """Return the text's chunks as lists of ``(sent_id, pos, token)``, and its sentence count.

    Text passed as a list of natural-language sentences is tokenized on whitespace instead.
    """
    if isinstance(text, list):
        return [
            chunk
            for indexed_sentence in enumerate(text)
            for chunk in split_sentence_into_chunks(*indexed_sentence)
        ], len(text)
    segments = [
        segment.strip(" ") for segment in regex.findall(r"[^.!?\n]+[.!?]*", text)
    ]
    sentences = [segment for segment in segments if segment]
    chunks = []
    for sent_id, sentence in enumerate(sentences):
        pos = 0
        for clause in regex.split(r"[(),]", sentence):
            tokens = regex.findall(r"[\p{L}\p{N}]+", clause)
            chunks.append([(sent_id, pos + i, token) for i, token in enumerate(tokens)])
            pos += len(tokens)
    return chunks, len(sentences)


def is_content(term: str, stop_words: Collection[str]) -> bool:
    return term not in stop_words and regex.search(r"\p{L}", term) is not None


def extract_ngrams(text: Text, length: int) -> list[tuple[tuple[str, ...], int, int]]:
    """Return every n-gram of ``length`` terms with its sentence ID and start position."""
    return [
        (tuple(token.lower() for _, _, token in chunk[i : i + length]), *chunk[i][:2])
        for chunk in split_into_chunks(text)[0]
        for i in range(len(chunk) - length + 1)
    ]


def compute_term_scores(text: Text, stop_words: Collection[str]) -> dict[str, float]:
    chunks, n_sentences = split_into_chunks(text)
    occurrences_by_term = defaultdict(list)
    left_context = defaultdict(list)
    right_context = defaultdict(list)
    for chunk in chunks:
        for occurrence in chunk:
            if is_content(occurrence[2].lower(), stop_words):
                occurrences_by_term[occurrence[2].lower()].append(occurrence)
    for (left, right), _, _ in extract_ngrams(text, 2):
        right_context[left].append(right)
        left_context[right].append(left)

    if not occurrences_by_term:
        return {}
    counts = [len(occurrences) for occurrences in occurrences_by_term.values()]
    max_tf = max(counts)
    tf_normalizer = statistics.fmean(counts) + statistics.pstdev(counts)
    scores = {}
    for term, occurrences in occurrences_by_term.items():
        tf = len(occurrences)
        sent_ids = {sent_id for sent_id, _, _ in occurrences}
        n_acronyms = sum(
            len(token) > 1 and bool(regex.fullmatch(r"\P{Ll}*\p{Lu}\P{Ll}*", token))
            for _, _, token in occurrences
        )
        n_capitalized = sum(
            pos > 0 and bool(regex.match(r"\p{Lu}", token))
            for _, pos, token in occurrences
        )
        dispersion = sum(
            len(set(context)) / len(context)
            for context in (left_context[term], right_context[term])
            if context
        )
        relatedness = 1 + dispersion * tf / max_tf
        casing = max(n_acronyms, n_capitalized) / (1 + math.log(tf))
        frequency = tf / tf_normalizer
        position = math.log(math.log(3 + statistics.median(sent_ids)))
        spread = len(sent_ids) / n_sentences
        scores[term] = (
            relatedness * position / (casing + (frequency + spread) / relatedness)
        )
    return scores


def reference_keywords(
    text: Text | None,
    stop_words: Collection[str] = STOP_WORDS,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[tuple[str, float]]:
    text = text or ""
    scores = compute_term_scores(text, stop_words)
    lengths = {1, 2, *settings.phrase_lengths}
    ngrams = [ngram for length in lengths for ngram in extract_ngrams(text, length)]
    counts = Counter(terms for terms, _, _ in ngrams)

    candidates = {}
    for terms, sent_id, pos in ngrams:
        if (
            len(terms) in settings.phrase_lengths
            and terms[0] in scores
            and terms[-1] in scores
        ):
            product, total = 1.0, 0.0
            for i, term in enumerate(terms):
                if term in scores:
                    product = product * scores[term]
                    total = total + scores[term]
                else:
                    bigram_prob = (
                        counts[terms[i - 1 : i + 1]] / counts[terms[i - 1 : i]]
                    )
                    bigram_prob *= counts[terms[i : i + 2]] / counts[(term,)]
                    product = product * (2 - bigram_prob)
                    total = total + bigram_prob - 1
            if total > -1:
                score = product / (counts[terms] * (1 + total))
                sort_key = (float(f"{score:.7e}"), sent_id, pos, len(terms))
                candidates.setdefault(" ".join(terms), (sort_key, score))
    top_keywords = sorted(candidates, key=candidates.get)[: settings.keyword_count]
    return [(keyword, candidates[keyword][1]) for keyword in top_keywords]


def keyword_score(
    text: str | None,
    stop_words: Collection[str] = STOP_WORDS,
    lemmas: Mapping[str, str] = LEMMAS,
    lexicon: Mapping[str, str] = LEXICON,
) -> float | None:
    keywords = reference_keywords(text, stop_words)
    score = 0.0
    for keyword, _ in keywords:
        labels = [lexicon.get(lemmas.get(word, word)) for word in keyword.split(" ")]
        for prev_label, label in zip([None, *labels], labels):
            factor = {"increment": 2, "decrement": 0.5, "revert": -1}.get(prev_label, 1)
            score += factor * {"positive": 1, "negative": -1}.get(label, 0)
    return score if keywords else None
