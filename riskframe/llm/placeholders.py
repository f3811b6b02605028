"""Canonicalise texts into templates with typed placeholders for numbers, names and units."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.texts import GAP, MARK, WORD, hash_strings, tokenize

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and other measures. Each entry lists the spellings of one unit.
_UNITS = """
    millimeter/millimetre/mm centimeter/centimetre/cm meter/metre kilometer/kilometre/km inch/inches foot/feet/ft yard
    mile acre hectare milligram/mg gram kilogram/kilo/kg ton/tonne ounce/oz pound/lb milliliter/millilitre/ml
    liter/litre cup pint quart gallon second/sec minute/min hour/hr day week month year cent dollar/usd/$ euro/eur/€
    gbp/£ yen/¥ rupee peso percent/% degree celsius fahrenheit kelvin mph watt kilowatt/kw volt joule calorie byte
    megabyte/mb gigabyte/gb
""".split()
# Words that often start a sentence and are never names.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does during each every find for from given he her
    his how i if in is it its let of on or she so suppose that the their then there these they this to was we what when
    where which while who why with you
""".split()
_UNIT_BY_SPELLING = {
    spelling + suffix: entry
    for entry in _UNITS
    for spelling in entry.split("/")
    for suffix in ("", "s")
}
_CURRENCY_AND_PERCENT = "$€£¥%"


class Templates(NamedTuple):
    """Flattened tokens of a text batch: their slot types (``kinds``), hashes (``values``) and offsets (``bounds``)."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def symbols(self, max_kind: int) -> np.ndarray:
        """Return the token hashes, substituting a placeholder for each slot whose kind is at most ``max_kind``."""
        return np.where(self.is_slot(max_kind), self.kinds, self.values)

    def is_slot(self, max_kind: int) -> np.ndarray:
        return (self.kinds != LITERAL) & (self.kinds <= max_kind)


def canonicalise(texts: pa.StringArray) -> Templates:
    """Build templates, ignoring case and punctuation and collapsing number runs such as ``1,250.50`` into one slot.

    A capitalised word is treated as a name unless it is a number, a unit or a common sentence starter.
    """
    vocabulary, token_ids, offsets = tokenize(texts, _classify_char)
    words = pa.array(vocabulary, pa.string())
    lowercase = pc.utf8_lower(words)
    units = pa.array(_UNIT_BY_SPELLING.values()).take(
        pc.index_in(lowercase, pa.array(_UNIT_BY_SPELLING.keys()))
    )
    kind_masks = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(words), pc.is_in(lowercase, pa.array(_NUMBER_WORDS))
        ),
        UNIT: units.is_valid(),
        NAME: pc.and_not(
            pc.utf8_is_title(words), pc.is_in(lowercase, pa.array(_SENTENCE_STARTERS))
        ),
    }
    word_kinds = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in kind_masks.values()],
        list(kind_masks),
        LITERAL,
    )
    kinds = word_kinds.astype(np.uint8)[token_ids]
    hashes = hash_strings(pc.coalesce(units, lowercase).to_numpy(False))[token_ids]

    continues_number = np.zeros(len(kinds) + 1, bool)
    continues_number[1:-1] = (kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)
    continues_number[offsets] = False
    keep_indices = np.flatnonzero(~continues_number[:-1])
    return Templates(
        kinds[keep_indices],
        hashes[keep_indices].view(np.int64),
        keep_indices.searchsorted(offsets),
    )


def _classify_char(character: str) -> int:
    """Classify a character. Digits (to split ``5km``) and ideographs (not space-delimited) are standalone tokens."""
    if character.isnumeric() or character in _CURRENCY_AND_PERCENT:
        return MARK
    if unicodedata.category(character)[0] not in "LM":
        return GAP
    return MARK if unicodedata.east_asian_width(character) == "W" else WORD
