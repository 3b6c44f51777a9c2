"""Document fingerprints from closed syncmers.

A run of words is an anchor if the smallest hash among the shorter runs inside
it lies at one of its ends. That depends on the run alone, so an edit only
changes the anchors that it touches, and equal passages have equal anchors
wherever they are. Anchors are never more than a few words apart, so a
fingerprint also has their places, and two fingerprints match where several
common anchors lie at a common displacement. Each inserted, removed or moved
passage brings a displacement of its own.

Everything here is a column expression; texts stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: words of an anchor and of the runs inside it
ANCHOR_WORDS = 5
INNER_WORDS = 2
#: words by which the displacements of two anchors may differ to support each other
DRIFT = 32
HASH_BITS = 24
PLACE_BITS = 32


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def anchors(text: Column, words: int = ANCHOR_WORDS, inner: int = INNER_WORDS) -> Column:
    """The anchors of a text in order, as ``hash << 32 | place of the first word``.

    A text in which no run qualifies has one anchor, all of it; these have few
    words. One without words, NULL included, has none.
    """
    runs = words - inner + 1

    def place(i: Column, value: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(value, 64 - HASH_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))

    def chosen(h: Column) -> Column:
        def at_edge(i: Column) -> Column:
            middle = [h[i + k] for k in range(1, runs - 1)]
            edge = F.least(h[i], h[i + runs - 1])
            return edge <= (F.least(*middle) if len(middle) > 1 else middle[0])

        starts = F.filter(F.sequence(F.lit(0), F.size(h) - runs), at_edge)
        return F.transform(starts, lambda i: place(i, _hash(*[h[i + k] for k in range(runs)])))

    def of_words(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - inner),
                             lambda i: _hash(*[w[i + k] for k in range(inner)]))
        whole = F.array(place(F.lit(0), _hash(w)))
        return (F.when(F.size(w) >= words, _let(_let(hashes, chosen), lambda f: F.when(F.size(f) > 0, f).otherwise(whole)))
                .when(F.size(w) > 0, whole)
                .otherwise(F.array().cast("array<long>")))

    return _let(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), of_words)


def fingerprint(found: Column) -> Column:
    """Anchors as text: for each, one hex digit of its distance to the one before and six of its hash."""
    def digits(a: Column, i: Column) -> Column:
        before = F.when(i > 0, found[i - 1]).otherwise(F.lit(0).cast("long"))
        gap = a.bitwiseAND((1 << PLACE_BITS) - 1) - before.bitwiseAND((1 << PLACE_BITS) - 1)
        entry = F.shiftleft(gap, HASH_BITS).bitwiseOR(F.shiftrightunsigned(a, PLACE_BITS))
        return F.lpad(F.hex(entry), HASH_BITS // 4 + 1, "0")

    return F.lower(F.array_join(F.transform(found, digits), ""))


def likeness(left: Column, right: Column, drift: int = DRIFT) -> Column:
    """Share of the anchors of two texts that match, 0 to 1.

    Anchors match if their hashes are equal and another pair has about the same
    displacement; a single pair needs no other. Each anchor matches once.
    Two texts without anchors are alike.
    """
    # both sides sorted by hash and place, with the side in the lowest bit
    both = F.sort_array(F.concat(F.transform(left, lambda a: a * 2), F.transform(right, lambda a: a * 2 + 1)))

    def displacements(c: Column) -> Column:
        def between(i: Column) -> Column:
            a, b = c[i - 1], c[i]
            moved = F.shiftrightunsigned(b, 1) - F.shiftrightunsigned(a, 1)
            same = F.shiftrightunsigned(a, PLACE_BITS + 1) == F.shiftrightunsigned(b, PLACE_BITS + 1)
            side = b.bitwiseAND(1) - a.bitwiseAND(1)
            return F.when(same & (side != 0), moved * side)

        found = F.transform(F.sequence(F.lit(1), F.size(c) - 1), between)
        return F.sort_array(F.filter(found, lambda d: d.isNotNull()))

    def supported(d: Column) -> Column:
        def near(x: Column, i: Column) -> Column:
            return F.coalesce(x - F.get(d, i - 1) <= drift, F.lit(False)) | F.coalesce(
                F.get(d, i + 1) - x <= drift, F.lit(False))

        return F.greatest(F.size(F.filter(d, near)), F.least(F.size(d), F.lit(1)))

    def in_both(c: Column) -> Column:
        """Anchors that can be paired by hash: for each, as many as the side with fewer has."""
        def step(so_far: Column, a: Column) -> Column:
            key, side = F.shiftrightunsigned(a, PLACE_BITS + 1), a.bitwiseAND(1) * 2 - 1
            ahead = F.when(so_far["key"] == key, so_far["ahead"]).otherwise(F.lit(0).cast("long"))
            return F.struct(key.alias("key"), (ahead + side).alias("ahead"),
                            (so_far["pairs"] + (ahead * side < 0).cast("int")).alias("pairs"))

        start = F.struct(F.lit(-1).cast("long").alias("key"), F.lit(0).cast("long").alias("ahead"),
                         F.lit(0).alias("pairs"))
        return F.aggregate(c, start, step, lambda end: end["pairs"])

    total = F.size(left) + F.size(right)
    common = F.when(F.arrays_overlap(F.transform(left, lambda a: F.shiftrightunsigned(a, PLACE_BITS)),
                                     F.transform(right, lambda a: F.shiftrightunsigned(a, PLACE_BITS))),
                    _let(both, lambda c: F.least(_let(displacements(c), supported), in_both(c)))).otherwise(0)
    return (F.when(total == 0, 1.0)
            .otherwise(2.0 * common / total))
