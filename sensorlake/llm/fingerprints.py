"""Fingerprints of documents whose likeness estimates the share of text in common.

A text is a bag of five-word shingles, weighted by how often they occur.  Each
occurrence of a shingle is told apart from the others by its number, and all of
them race at each of the fingerprint's positions, whose value is the winner.
Two texts have the same winner at a position with a probability equal to their
generalised Jaccard similarity (sum of smaller weights over sum of larger
ones), so the share of equal positions estimates it.

The race is run in rounds, in each of which every occurrence reaches one
position drawn by hash; whoever comes in an earlier round wins.  Once all
positions are reached, later rounds cannot change a winner and are left out.
This gives the same fingerprint as running them all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.llm.expressions import let, words_of

SHINGLE_WORDS = 5
#: Positions of a fingerprint, a power of two.
POSITION_BITS = 7
POSITIONS = 2**POSITION_BITS
#: Rounds in which an occurrence reaches one position, at most 15.  In a last one it reaches all others.
ROUNDS = 12


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the text's shingles, sorted.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """

    def runs(h: Column) -> Column:
        n = F.size(h)
        starts = F.slice(h, 1, F.greatest(n - size + 1, F.least(n, F.lit(1))))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, size))))

    return F.sort_array(let(F.transform(words_of(text), lambda w: F.xxhash64(w)), runs))


def occurrence_hashes(shingles: Column) -> Column:
    """One hash for each of the sorted ``shingles``, equal ones told apart by their number; sorted."""

    def numbered(s: Column) -> Column:
        first = lambda h, i: F.when(~F.get(s, i - 1).eqNullSafe(h), F.struct(h.alias("h"), i.alias("at")))
        firsts = F.filter(F.transform(s, first), lambda x: x.isNotNull())
        last = lambda e, i: F.coalesce(F.get(e, i + 1)["at"], F.size(s)) - 1
        runs = let(firsts, lambda e: F.transform(e, lambda x, i: F.struct(x["h"].alias("h"), (last(e, i) - x["at"]).alias("more"))))
        more = F.transform(
            F.filter(runs, lambda x: x["more"] > 0),
            lambda x: F.transform(F.sequence(F.lit(1), x["more"]), lambda k: F.xxhash64(k, x["h"])),
        )
        return F.sort_array(F.concat(F.array_distinct(s), F.flatten(more)))

    return let(shingles, lambda s: F.when(F.size(F.array_distinct(s)) < F.size(s), numbered(s)).otherwise(s))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: eight hex digits for each of the ``POSITIONS``.

    That of a text without words is all zeros.
    """
    low = 64 - POSITION_BITS
    place = lambda x: F.shiftright(x, low)

    def winners(ranked: Column) -> Column:
        """The first at each position; the highest bits of a hash are its position."""
        return let(ranked, lambda s: F.filter(s, lambda x, i: ~place(x).eqNullSafe(place(F.get(s, i - 1)))))

    def marked(won: Column, r: Column) -> Column:
        """The winners with the round's number below the position, so that earlier rounds sort first."""
        return F.transform(won, lambda x: x.bitwiseAND(~(15 << (low - 4))).bitwiseOR(F.shiftleft(r.cast("long"), low - 4)))

    def race(e: Column) -> Column:
        def next_round(won: Column, r: Column) -> Column:
            reached = winners(F.sort_array(F.transform(e, lambda x: F.xxhash64(x, r))))
            return F.when(F.size(won) < POSITIONS, winners(F.sort_array(F.concat(won, marked(reached, r))))).otherwise(won)

        def last_round(won: Column) -> Column:
            places = F.sequence(F.lit(-POSITIONS // 2).cast("long"), F.lit(POSITIONS // 2 - 1).cast("long"))
            # The seeds must differ from the numbers of the rounds.
            best = lambda p: F.array_min(F.transform(e, lambda x: F.xxhash64(x, p + POSITIONS)))
            left = F.transform(
                F.array_except(places, F.transform(won, place)),
                lambda p: F.shiftleft(p, low).bitwiseOR(best(p).bitwiseAND(2**low - 1)),
            )
            return F.when(F.size(won) < POSITIONS, F.sort_array(F.concat(won, left))).otherwise(won)

        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
        won = F.aggregate(rounds, marked(winners(e), F.lit(0)), next_round)
        return F.when(F.size(e) > 0, let(won, last_round)).otherwise(e)

    digits = lambda x: F.substr(F.hex(x.bitwiseAND(2**32 - 1) + 2**32), F.lit(2))
    names = F.transform(let(occurrence_hashes(shingle_hashes(text)), race), digits)
    return F.lower(F.rpad(F.array_join(names, ""), 8 * POSITIONS, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of positions at which two fingerprints agree.  Two texts without words are alike."""
    names = lambda x: F.regexp_extract_all(x, F.lit("[0-9a-f]{8}"), F.lit(0))
    same = F.filter(F.arrays_zip(names(a), names(b)), lambda p: p["0"] == p["1"])
    return F.when(a == b, 1.0).otherwise(F.size(same) / POSITIONS)
