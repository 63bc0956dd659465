"""Order-sensitive document fingerprints (Order MinHash).

MinHash sees a text as a set, so moving paragraphs about changes nothing.  Order
MinHash also keeps the order in which the chosen parts stand, which makes equal
signatures rare between texts that many edits separate.

A text's k-mers are its runs of ``K`` words; those that begin with its last words
are shorter.  Repeats of a k-mer are numbered, so the third occurrence differs from
the first.  A hash of k-mer and number assigns each to one of ``SLOTS`` slots and
ranks it there; each slot keeps the ``KEPT`` lowest, puts them back into text order
and hashes them as a tuple.

Each k-mer is one number, so that sorting stays cheap: its slot in the highest bits,
the rest of its hash, and its place in the text in the lowest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.shared import bind, words

K = 2
KEPT = 2
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
#: Bits for a k-mer's place in the text; places beyond 2**24 words start over.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
HASH_BITS = 64 - SLOT_BITS - PLACE_BITS
HASHES = (1 << HASH_BITS) - 1


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACES).bitwiseOR(place.cast("bigint").bitwiseAND(PLACES))


def _equal_above(bits: int, one: Column, other: Column) -> Column:
    """Whether two numbers agree but for their lowest ``bits``; NULL if either is."""
    return F.shiftright(one.bitwiseXOR(other), bits) == 0


def _kmers(found: Column) -> Column:
    return F.transform(found, lambda w, i: _placed(F.xxhash64(w, *(F.get(found, i + n) for n in range(1, K))), i))


def _numbered(repeats: Column) -> Column:
    """New hashes for the second and later occurrences, which stand together in text order."""
    first = lambda x, i: ~F.coalesce(_equal_above(PLACE_BITS, x, F.get(repeats, i - 1)), F.lit(False))
    firsts = F.filter(F.transform(repeats, lambda x, i: F.when(first(x, i), i)), lambda i: i.isNotNull())

    def number(starts: Column) -> Column:
        end = lambda j: F.coalesce(F.get(starts, j + 1), F.size(repeats))
        again = lambda start, j: F.transform(
            F.slice(repeats, start + 1, end(j) - start), lambda x, n: _placed(F.xxhash64(F.shiftright(x, PLACE_BITS), n), x)
        )
        return F.flatten(F.transform(starts, again))

    return bind(firsts, number)


def _ranked(ordered: Column) -> Column:
    """The k-mers by slot and rank; a k-mer's first occurrence keeps its hash."""
    repeats = F.filter(ordered, lambda x, i: _equal_above(PLACE_BITS, x, F.get(ordered, i - 1)))
    return bind(
        repeats,
        lambda found: F.when(F.size(found) == 0, ordered).otherwise(
            F.sort_array(F.concat(F.array_except(ordered, found), _numbered(found)))
        ),
    )


def _lowest(ranked: Column) -> Column:
    """Each slot's ``KEPT`` lowest k-mers in text order, their place above the rest of the hash."""
    beyond = lambda x, i: F.coalesce(_equal_above(64 - SLOT_BITS, x, F.get(ranked, i - KEPT)), F.lit(False))
    turned = lambda x: (
        F.shiftleft(F.shiftright(x, 64 - SLOT_BITS), 64 - SLOT_BITS)
        .bitwiseOR(F.shiftleft(x.bitwiseAND(PLACES), HASH_BITS))
        .bitwiseOR(F.shiftright(x, PLACE_BITS).bitwiseAND(HASHES))
    )
    return F.sort_array(F.transform(F.filter(ranked, lambda x, i: ~beyond(x, i)), turned))


def _tuples(chosen: Column) -> Column:
    """One hash per slot over its k-mers in their order."""
    same = lambda x, i: F.coalesce(_equal_above(64 - SLOT_BITS, x, F.get(chosen, i)), F.lit(False))
    rest = lambda x: x.bitwiseAND(HASHES)
    hashed = lambda x, i: F.xxhash64(
        F.shiftright(x, 64 - SLOT_BITS), rest(x), *(F.when(same(x, i + n), rest(F.get(chosen, i + n))) for n in range(1, KEPT))
    )
    return F.filter(F.transform(chosen, lambda x, i: F.when(~same(x, i - 1), hashed(x, i))), lambda x: x.isNotNull())


def signature(text: Column) -> Column:
    """The text's signature: one hash per slot that any k-mer fell into.

    A NULL text counts as empty and has an empty signature.
    """
    kmers = bind(words(text), _kmers)
    return bind(bind(bind(F.sort_array(kmers), _ranked), _lowest), _tuples)


def likeness(one: Column, other: Column) -> Column:
    """Share of slots with equal hashes, 0 to 1; 1 for two empty signatures."""
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / most)


def as_text(signature: Column) -> Column:
    """A signature as a string of hexadecimal numbers."""
    return F.array_join(F.transform(signature, lambda x: F.hex(x)), ".")
