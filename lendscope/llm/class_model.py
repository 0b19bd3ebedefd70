"""The numpy part of the language model: contexts, classes, training steps and log-probabilities.

A word is reached in three steps: its class, its part of the class, and its share of the part.
The first two are softmaxes over the weights of the word's context; the last is counted.
Each feature has a row of weights, for the classes and for the parts, which all classes share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendscope.llm.words import LOWER, Texts, mix, words_of

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x656E64)

#: Groups of words by spelling, and frequent words with a class of their own; the end has one too.
GROUPS, OWN_CLASSES = 23, 8
CLASSES = 1 + OWN_CLASSES + GROUPS

#: Parts of each class, by the last bits of a word's fingerprint; as many as classes, so that both softmaxes are one step.
PARTS = CLASSES

#: Weights of a feature, and features of a word: as the word before, and as the one before that.
WIDTH, WORD_ROWS = CLASSES + PARTS, 2

#: Ways in which the last three words can be spelled; a group more stands for no word.
SPELLINGS = (GROUPS + 1) ** 3

#: Rare words share the weights of so many hashed ones.
HASHED = 1024

#: Hashed words and spellings, whose weights every task gets.
SHARED = HASHED + SPELLINGS

#: Weights stay within this limit. They are kept in steps of 1 / ``SCALE``, and those below ``LEAST_WEIGHT`` as zeros.
LIMIT, SCALE, LEAST_WEIGHT = 7.9, 16, 0.25

#: Words in one step of training.
STEP_WORDS = 4096


@dataclass
class Tokens:
    """All words of some texts with an end after each text: fingerprints, spelling groups and bounds."""

    values: np.ndarray
    groups: np.ndarray
    offsets: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    """Words with A-Z read as a-z, each text closed by its end."""
    words = words_of(texts, lower=True)
    offsets = words.offsets + np.arange(len(texts) + 1)
    inside = np.ones(int(offsets[-1]), bool)
    inside[offsets[1:] - 1] = False
    values, groups = np.full(len(inside), END), np.zeros(len(inside), np.int64)
    values[inside] = words.hashes
    # First two letters and the last tell languages and endings apart. They are read as in the
    # fingerprint, so that a word has one group however it is written.
    first, last = words.starts, words.ends - 1
    letters = [LOWER[texts.data[place]].astype(np.uint64) for place in (first, np.minimum(first + 1, last), last)]
    spelled = (letters[0] | np.uint64(0x20)) << np.uint64(16) | letters[1] << np.uint64(8) | letters[2]
    groups[inside] = (mix(spelled) % np.uint64(GROUPS)).astype(np.int64)
    return Tokens(values, groups, offsets)


def found_at(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(values), -1)
    distinct, places = np.unique(values, return_inverse=True)
    place = np.minimum(np.searchsorted(words, distinct), len(words) - 1)
    return np.where(words[place] == distinct, place, -1)[places]


def contexts(tokens: Tokens, own: np.ndarray) -> np.ndarray:
    """Rows of each word's three features: the word before, the one before that, and how the last three are spelled.

    The sorted words in ``own`` have weights of their own, which follow the shared ones in the same order.
    """
    # An end stands before the first word, too.
    values = np.append(tokens.values, END)
    place = found_at(values, own)
    slot = np.where(place >= 0, SHARED + place, (mix(values) % np.uint64(HASHED)).astype(np.int64))
    slot, end = slot[:-1], slot[-1]
    since = np.arange(len(slot)) - np.repeat(tokens.offsets[:-1], np.diff(tokens.offsets))
    rows = np.empty((3, len(slot)), np.int32)
    spelled = np.zeros(len(slot), np.int64)
    for k in (1, 2, 3):
        spelled = spelled * (GROUPS + 1) + np.where(since >= k, np.roll(tokens.groups, k) + 1, 0)
        if k < 3:
            rows[k - 1] = np.where(since >= k, np.roll(slot, k), end) * WORD_ROWS + k - 1
    rows[2] = (HASHED + spelled) * WORD_ROWS
    return rows


@dataclass
class Classes:
    """Words with a class of their own (sorted), and the counts of all words by class and part."""

    own: np.ndarray
    sizes: np.ndarray

    def __post_init__(self) -> None:
        of_class = self.sizes.sum(axis=1)
        self.class_logs = np.log(of_class / of_class.sum()).astype(np.float32)
        self.part_logs = np.log(self.sizes / of_class[:, None]).astype(np.float32)

    def of(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Class and part of each word: 0 for the end, then the words in ``own``, then the spelling groups."""
        found = 1 + OWN_CLASSES + tokens.groups
        if len(self.own):
            place = np.minimum(np.searchsorted(self.own, tokens.values), len(self.own) - 1)
            found = np.where(self.own[place] == tokens.values, 1 + place, found)
        return np.where(tokens.values == END, 0, found), (tokens.values % np.uint64(PARTS)).astype(np.int64)


def _chances(weights: np.ndarray, rows: np.ndarray, model: Classes, target: np.ndarray) -> np.ndarray:
    """Probabilities of all classes, and of the parts of the ``target`` class, for each context.

    ``weights`` may be kept in steps. They are limited, so no sum can overflow.
    """
    total = weights.take(rows[0], axis=0).astype(np.float32, copy=False)
    for row in rows[1:]:
        total += weights.take(row, axis=0)
    if weights.dtype == np.int8:
        total /= SCALE
    total[:, :CLASSES] += model.class_logs
    total[:, CLASSES:] += model.part_logs.take(target, axis=0)
    np.exp(total, out=total)
    halves = total.reshape(-1, CLASSES)
    halves /= (halves @ np.ones(CLASSES, np.float32))[:, None]
    return total


def _descend(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, wrong: np.ndarray, rate: float) -> None:
    """One step for each of ``rows``, with all that was wrong there; the more often a row was seen, the shorter its step."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    used, times = rows[first], np.diff(np.append(first, len(rows)))
    steps = wrong.take(order[first], axis=0)
    # Most rows occur once; only the others need sums.
    often = np.flatnonzero(times > 1)
    if len(often):
        repeated = order[np.repeat(times > 1, times)]
        steps[often] = np.add.reduceat(wrong.take(repeated, axis=0), np.append(0, np.cumsum(times[often])[:-1]), axis=0)
    seen[used] += times
    steps *= (-rate / np.sqrt(seen[used] * times))[:, None].astype(np.float32)
    steps += weights.take(used, axis=0)
    weights[used] = np.clip(steps, -LIMIT, LIMIT, out=steps)


def train(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, tokens: Tokens, model: Classes, rate: float) -> None:
    """Gradient steps over all words, in place; ``seen`` counts how often each row was used."""
    classes, parts = model.of(tokens)
    for start in range(0, len(classes), STEP_WORDS):
        span = slice(start, start + STEP_WORDS)
        target, each = classes[span], np.arange(len(classes[span]))
        wrong = _chances(weights, rows[:, span], model, target)
        wrong[each, target] -= 1
        wrong[each, CLASSES + parts[span]] -= 1
        # A word that is a class of its own has no parts.
        wrong[target <= OWN_CLASSES, CLASSES:] = 0
        for row in rows[:, span]:
            _descend(weights, seen, row, wrong, rate)


def log10_words(weights: np.ndarray, rows: np.ndarray, tokens: Tokens, counts: np.ndarray, model: Classes) -> np.ndarray:
    """Logarithm to base 10 of each word's probability in its context; ``counts`` are those of the words in training."""
    classes, parts = model.of(tokens)
    found = np.empty(len(classes))
    for start in range(0, len(classes), STEP_WORDS):
        span = slice(start, start + STEP_WORDS)
        target, part, each = classes[span], parts[span], np.arange(len(classes[span]))
        chances = _chances(weights, rows[:, span], model, target)
        share = chances[each, CLASSES + part] * (counts[span] + 1) / model.sizes[target, part]
        found[span] = np.log10(chances[each, target]) + np.log10(np.where(target > OWN_CLASSES, share, 1))
    return found


def packed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of weights as bytes, a place and a value for each that isn't kept as zero, and where each row begins."""
    steps = np.rint(np.where(np.abs(weights) < LEAST_WEIGHT, 0, weights) * SCALE).astype(np.int8)
    row, place = np.nonzero(steps)
    data = np.stack([place.astype(np.uint8), steps[row, place].view(np.uint8)], axis=1)
    return data, np.append(0, np.cumsum(np.bincount(row, minlength=len(weights)))) * 2


def unpacked(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Steps of the rows that :func:`packed` made bytes of, of ``sizes`` bytes each."""
    pairs = np.frombuffer(data, np.uint8).reshape(-1, 2)
    steps = np.zeros((len(sizes), WORD_ROWS * WIDTH), np.int8)
    steps[np.repeat(np.arange(len(sizes)), sizes // 2), pairs[:, 0]] = pairs[:, 1].view(np.int8)
    return steps
