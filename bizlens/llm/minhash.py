"""Short fingerprints whose equal places tell how alike two texts are: one-permutation MinHash in b bits.

Everything is built from Spark's own functions, so fingerprints can be computed
wherever a column can.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a shingle's hash, and how many of a bin's lowest value are stored: one hex digit.
HASH_BITS, STORED_BITS = 63, 4
#: A multiplier and a shift for each bin that an empty one asks in turn, before all filled ones are ranked for it.
PROBES = [(2 * n + 3, 37 * n * n + 11 * n + 1) for n in range(24)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def shingle_hashes(text: str | Column, shingle_words: int = 5) -> Column:
    """A hash from 0 to 2^63 - 1 of each run of ``shingle_words`` words, in lower case.

    A text of fewer words has one shingle of all of them, one without words has none.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))

    def hashed(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (shingle_words - 1), F.lit(1)))
        return F.transform(
            starts, lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, shingle_words))).bitwiseAND(2**HASH_BITS - 1)
        )

    return _let(_let(words, lambda w: F.transform(w, lambda word: F.xxhash64(word))), hashed)


def fingerprint(text: str | Column, shingle_words: int = 5, bins: int = 256) -> Column:
    """The text's fingerprint: one hex digit for each of ``bins`` bins, a power of two.

    Each shingle is hashed once and falls into the bin that its upper bits name;
    a bin keeps its lowest hash. An empty bin borrows from a filled one: every bin
    has an order of all others, the same for all texts, and takes the first that is
    filled. So two texts agree in a bin about as often as their sets of shingles
    overlap. Stored are the low bits of each value, mixed with the bin's number.
    Texts without words share a fingerprint of their own.
    """
    shift = HASH_BITS - (bins.bit_length() - 1)
    low = (1 << shift) - 1
    # A mark with all lower bits set closes each bin, so that none is missing once the hashes are sorted.
    marks = F.array(*(F.lit((i << shift) | low) for i in range(bins)))

    def lowest(hashes: Column) -> Column:
        first = F.filter(hashes, lambda value, i: (i == 0) | (F.get(hashes, i - 1) < value.bitwiseAND(~low)))
        return F.transform(first, lambda value: F.when(value.bitwiseAND(low) != low, value))

    def digits(values: Column, filled: Column) -> Column:
        def borrowed(i: Column) -> Column:
            asked = (F.get(values, (i * a + b).bitwiseAND(bins - 1)) for a, b in PROBES)
            ranked = F.transform(filled, lambda j: F.xxhash64(i, j).bitwiseAND(-bins).bitwiseOR(j.cast("long")))
            return F.coalesce(*asked, F.get(values, F.array_min(ranked).bitwiseAND(bins - 1).cast("int")), F.lit(0))

        stored = lambda own, i: F.hex(F.xxhash64(F.coalesce(own, borrowed(i)), i).bitwiseAND(2**STORED_BITS - 1))
        return F.lower(F.array_join(F.transform(values, stored), ""))

    values = _let(F.sort_array(F.concat(shingle_hashes(text, shingle_words), marks)), lowest)
    places = F.sequence(F.lit(0), F.lit(bins - 1))
    return _let(values, lambda v: _let(F.filter(places, lambda j: F.get(v, j).isNotNull()), lambda filled: digits(v, filled)))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated share of common shingles of two texts by their fingerprints, from 0 to 1.

    Different values agree in their stored bits by chance; that share is taken out.
    """
    left, right = (F.regexp_extract_all(c, F.lit("."), F.lit(0)) for c in (left, right))
    equal = _let(F.zip_with(left, right, lambda a, b: a == b), lambda same: F.size(F.filter(same, lambda s: s)) / F.size(same))
    chance = 2.0**-STORED_BITS
    return F.greatest((equal - chance) / (1 - chance), F.lit(0.0))
