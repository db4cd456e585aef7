"""Text templates: word n-grams in which numbers, units and names are replaced by typed placeholders."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.batches import lengths_to_offsets, concat_ranges
from airledger.llm.words import (
    DIGIT,
    SIGN,
    UPPER,
    UnicodeWordSplitter,
    SpanHasher,
    Words,
)

FIXED, NUMBER, UNIT, NAME = range(4)
# A window with fewer fixed words would match any numeric table or list of names, so it is hashed without placeholders.
MIN_FIXED_WORDS = 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency, etc. These words only count as units directly after a number.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees
    percent degree degrees mph kph watt watts volt volts calorie calories
"""
# Common first words of English sentences and questions. These are never treated as names, even when capitalised.
OPENING_WORDS = """
    a an the this that these those each every all some there it i we you they
    if when while after before then and but or so in on at for from to of by with
    what which who whose where why how is are was were do does did can will
    find calculate compute solve suppose let given
"""


class Canonicaliser:
    """Splits texts into sliding windows of lowercase words without punctuation and hashes their templates."""

    def __init__(self):
        self._alphabet = UnicodeWordSplitter()
        word_lists = (
            self._alphabet.words(pa.array([words]))[0]
            for words in (NUMBER_WORDS, UNIT_WORDS, OPENING_WORDS)
        )
        self._numbers, self._units, self._openers = (
            pa.array(words.hashes()) for words in word_lists
        )

    def windows(
        self,
        texts: pa.Array,
        widths: Sequence[int],
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield (text indices, columns) batches for the windows of the given widths that pass `hash_filter`.

        The columns are `template` (the hash), `place` (word offset in the text), `n_words` (word count of the text),
        `words` (word hashes) and `slots` (slot types). Names are detected only by capitalisation, which a copy may
        have lost, so a window containing names is emitted twice: with and without name placeholders.
        """
        words, char_classes = self._alphabet.words(texts)
        word_hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        quantity_slots = self._quantities(words, char_classes, word_hashes)
        is_name = self._names(words, char_classes, word_hashes) & (
            quantity_slots == FIXED
        )
        literal_hasher = SpanHasher(word_hashes)
        name_cumsum = lengths_to_offsets(is_name)
        for slots, requires_name in (
            (quantity_slots, False),
            (np.where(is_name, np.int8(NAME), quantity_slots), True),
        ):
            template_hasher = SpanHasher(
                np.where(slots == FIXED, word_hashes, slots.astype(np.uint64))
            )
            fixed_cumsum = lengths_to_offsets(slots == FIXED)
            for width in widths:
                starts = concat_ranges(
                    words.offsets[:-1], np.maximum(word_counts - width + 1, 0)
                )
                if requires_name:
                    starts = starts[name_cumsum[starts + width] > name_cumsum[starts]]
                hashes = template_hasher(starts, starts + width)
                generic_idx = np.flatnonzero(
                    fixed_cumsum[starts + width] - fixed_cumsum[starts]
                    < MIN_FIXED_WORDS
                )
                hashes[generic_idx] = literal_hasher(
                    starts[generic_idx], starts[generic_idx] + width
                )
                selection = hash_filter(hashes) if hash_filter else slice(None)
                starts = starts[selection]
                hashes = hashes[selection]
                text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
                word_idx = (starts[:, None] + np.arange(width)).ravel()
                offsets = np.arange(len(starts) + 1) * width
                columns = {
                    "template": hashes.view(np.int64),
                    "place": starts - words.offsets[text_idx],
                    "n_words": word_counts[text_idx],
                    "words": pa.ListArray.from_arrays(
                        offsets, word_hashes[word_idx].view(np.int64)
                    ),
                    "slots": pa.ListArray.from_arrays(offsets, slots[word_idx]),
                }
                yield text_idx, columns

    def _quantities(
        self, words: Words, char_classes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Classify each word as NUMBER, UNIT or FIXED."""
        first_class = char_classes[words.starts]
        is_number = (first_class == DIGIT) | _is_in(word_hashes, self._numbers)
        slots = np.where(
            is_number,
            np.int8(NUMBER),
            np.where(first_class == SIGN, np.int8(UNIT), np.int8(FIXED)),
        )
        after_number_idx = np.setdiff1d(np.flatnonzero(is_number) + 1, words.offsets)
        slots[after_number_idx[_is_in(word_hashes[after_number_idx], self._units)]] = (
            UNIT
        )
        return slots

    def _names(
        self, words: Words, char_classes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of words that start but do not end with an uppercase letter, excluding `OPENING_WORDS`."""
        is_name = (char_classes[words.starts] == UPPER) & (
            char_classes[words.ends - 1] != UPPER
        )
        capitalised_idx = np.flatnonzero(is_name)
        is_name[
            capitalised_idx[_is_in(word_hashes[capitalised_idx], self._openers)]
        ] = False
        return is_name


def _is_in(hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(hashes), value_set).to_numpy(zero_copy_only=False)
