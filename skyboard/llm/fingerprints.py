"""Short fingerprints of texts, whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once, the hash's upper bits
choose one of 256 bins, and each bin keeps its smallest hash. An empty bin
takes over the hash of a bin that its own pseudo-random sequence of bins
reaches first (optimal densification), so that short texts compare as well
as long ones. Only four bits of each bin are stored; chance agreement of
so few bits is taken out of the estimate again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BINS, BITS = 256, 4
#: The least prime above BINS. Modulo a prime, every step width visits all numbers.
PRIME = 257
#: Bins that an empty bin tries one by one before it compares all filled ones.
TRIES = 8
#: Within its bin, the largest hash stands for "empty".
EMPTY = (1 << 56) - 1
LANES = 64 // BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(code: Column) -> Column:
    """0 to 255, in the order of the signed hashes."""
    return F.shiftright(code, 56).cast("int") + BINS // 2


def shingle_hashes(text: Column, shingle: int) -> Column:
    """Hashes of all runs of ``shingle`` words; of the whole sequence if there are fewer words."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0)))
        return F.transform(starts, lambda k: F.xxhash64(*[F.get(w, k + n) for n in range(shingle)]))

    return _let(words, runs)


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where a bin has none."""
    ends = F.array(*[F.lit(((b - BINS // 2) << 56) + EMPTY) for b in range(BINS)])

    def firsts(codes: Column) -> Column:
        return F.filter(codes, lambda x, k: ~_bin(x).eqNullSafe(_bin(F.get(codes, k - 1))))

    smallest = _let(F.sort_array(F.array_union(hashes, ends)), firsts)
    return F.transform(smallest, lambda x: F.when(x.bitwiseAND(EMPTY) != EMPTY, x))


def _densified(bins: Column) -> Column:
    """``bins`` with every null replaced by the first filled bin in the null's own sequence of bins."""
    # Bin b looks at start, start + step, start + 2 * step ... modulo the prime; back is 1 / step.
    walks = [((b * 91 + 17) % PRIME, 1 + (b * b * 5 + b * 3 + 1) % (PRIME - 1)) for b in range(BINS)]
    table = F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(step).alias("step"), F.lit(pow(step, -1, PRIME)).alias("back"))
        for start, step in walks
    ])

    def nearest(filled: Column, walk: Column) -> Column:
        def reached(x: Column) -> Column:
            return F.struct(F.pmod((_bin(x) - walk["start"]) * walk["back"], F.lit(PRIME)).alias("steps"), x.alias("code"))

        return F.array_min(F.transform(filled, reached))["code"]

    def fill(all_bins: Column, filled: Column) -> Column:
        def one(x: Column, walk: Column) -> Column:
            tried = [F.get(all_bins, (walk["start"] + walk["step"] * t) % PRIME) for t in range(TRIES)]
            # Hashed with the bin's start, one hash in many bins gives unrelated low bits in each.
            return F.xxhash64(F.coalesce(x, *tried, nearest(filled, walk)), walk["start"])

        return F.zip_with(all_bins, table, one)

    return _let(bins, lambda b: _let(F.filter(b, lambda x: x.isNotNull()), lambda filled: fill(b, filled)))


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The fingerprint of a text: the low bits of all bins, packed into 16 whole numbers.

    Equal texts have equal fingerprints. Texts without words, null ones too,
    are all alike and unlike any other.
    """
    hashes = shingle_hashes(F.coalesce(text, F.lit("")), shingle)

    def pack(codes: Column) -> Column:
        low = (1 << BITS) - 1
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // LANES - 1)), lambda n: F.aggregate(
            F.slice(codes, n * LANES + 1, LANES), F.lit(0).cast("bigint"),
            lambda packed, x: F.shiftleft(packed, BITS).bitwiseOR(x.bitwiseAND(low)),
        ))

    return _let(_densified(_bins(hashes)), pack)


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), LANES, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles among all of two texts, 0 to 1, from their fingerprints.

    Bins of unlike texts agree by chance once in 16; the estimate corrects
    for it. Its standard error is 0.03 at most.
    """
    lowest = int("1" * LANES, 16)

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        half = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(half.bitwiseOR(F.shiftrightunsigned(half, 1)).bitwiseAND(lowest))

    unlike = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 5) -> DataFrame:
    """``docs`` with one more column ``fingerprint``, which replaces one of that name.

    Each row's whole text counts, and rows don't affect one another: repeated
    rows get equal fingerprints, an empty table stays empty, no row moves.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col(text_col), shingle))
