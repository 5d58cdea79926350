"""Order MinHash fingerprints as column expressions, which run inside the JVM and need no shuffle.

The method is from Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is tagged
with its occurrence number, so repeats count. For each permutation, the k-mers with the smallest hashes are selected,
sorted by text position and hashed as a tuple. Two texts match in a slot only if they contain those k-mers in the same
order, so moving a passage changes the fingerprint even though the set of k-mers barely changes.

The permutations are rotations of a single hash ring. Each is min-wise on its own, and they all share one sort.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import select_texts, text_or_empty

# Word-level symbols. Long runs are split so that scripts without spaces also produce many symbols.
WORD_SYMBOLS = r"[^\s⺀-鿿]{1,24}|\S"
CHARACTER_SYMBOLS = r"(?s)."

SLOT_DIGITS = 8

# A long packs a hash (high 32 bits) and a text position (low 32 bits), so it sorts by hash and then by position.
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint settings: ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer_size`` ``symbols`` matches."""

    kmer_size: int = 2
    tuple_size: int = 2
    slots: int = 32
    symbols: str = WORD_SYMBOLS

    def __post_init__(self) -> None:
        if min(self.kmer_size, self.tuple_size, self.slots) < 1:
            raise ValueError(
                "k-mers, tuples and fingerprints need a size of at least 1"
            )


def fingerprint_documents(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including duplicates. Other columns are ignored."""
    return select_texts(docs).select(
        "doc_id", fingerprint("text", config).alias("fingerprint")
    )


def fingerprint(text: Column | str, config: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the fingerprint of a full text, as eight hex digits per slot. Equal texts have equal fingerprints.

    A text shorter than a k-mer is treated as a single k-mer. Null, empty and blank texts share one fingerprint.
    Runs in O(n log n) in the text length, regardless of how often a k-mer repeats.
    """
    symbols = F.regexp_extract_all(text_or_empty(text), F.lit(config.symbols), 0)
    kmers = _let(symbols, lambda tokens: _hash_kmers(tokens, config.kmer_size))
    return _let(
        kmers,
        lambda hashes: _let(
            _build_hash_ring(hashes),
            lambda ring: _compute_slot_hashes(hashes, ring, config),
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots that match between two fingerprints, from 0 to 1. Null if either is null."""
    left_slots, right_slots = (
        F.regexp_extract_all(col, F.lit("." * SLOT_DIGITS), 0) for col in (left, right)
    )
    matches = F.array_remove(
        F.zip_with(left_slots, right_slots, lambda a, b: a == b), False
    )
    return F.try_divide(F.array_size(matches) * SLOT_DIGITS, F.length(left))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted, non-empty array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(hash_value, 32).bitwiseOR(position)


def _hash_kmers(symbols: Column, kmer_size: int) -> Column:
    """Return the packed hash and position of each k-mer, in text order."""
    positions = F.sequence(F.lit(0), F.greatest(F.size(symbols) - kmer_size, F.lit(0)))
    return F.transform(
        positions,
        lambda pos: _pack_hash_and_position(
            F.xxhash64(*(F.get(symbols, pos + k) for k in range(kmer_size))), pos
        ),
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Sort positions by the combined hash of their k-mer and its occurrence number."""

    def rehash(kmer: Column, occurrence: Column) -> Column:
        return _pack_hash_and_position(
            F.xxhash64(_pack_hash_and_position(F.shiftright(kmer, 32), occurrence)),
            kmer.bitwiseAND(_POSITION_MASK),
        )

    return _let(
        F.sort_array(kmers),
        lambda sorted_kmers: F.sort_array(
            F.zip_with(sorted_kmers, _occurrence_numbers(sorted_kmers), rehash)
        ),
    )


def _occurrence_numbers(sorted_kmers: Column) -> Column:
    """Number k-mers from 1 within each run of equal hashes. The input must be sorted by hash and position."""

    def is_run_end(index: Column) -> Column:
        return ~F.shiftright(
            F.get(sorted_kmers, index - 1).bitwiseXOR(F.get(sorted_kmers, index)), 32
        ).eqNullSafe(0)

    def number_within_runs(run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: F.sequence(
                F.lit(1), end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            ),
        )

    return F.flatten(
        _let(
            F.filter(F.sequence(F.lit(1), F.size(sorted_kmers)), is_run_end),
            number_within_runs,
        )
    )


def _compute_slot_hashes(kmers: Column, ring: Column, config: OrderMinHash) -> Column:
    def hash_tuple(start_index: Column) -> Column:
        selected = (
            F.get(ring, (start_index + rank) % F.size(ring))
            for rank in range(config.tuple_size)
        )
        sorted_positions = F.sort_array(
            F.array(
                *(entry.bitwiseAND(_POSITION_MASK).cast("int") for entry in selected)
            )
        )
        return F.xxhash64(
            F.transform(
                sorted_positions, lambda pos: F.shiftright(F.get(kmers, pos), 32)
            )
        )

    def hash_slot(slot_index: Column) -> Column:
        origin = F.shiftleft(slot_index.cast("long") * ((1 << 32) // config.slots), 32)
        return F.lpad(
            F.hex(
                F.shiftrightunsigned(_let(count_below(ring, origin), hash_tuple), 32)
            ),
            SLOT_DIGITS,
            "0",
        )

    return F.lower(
        F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(config.slots - 1)), hash_slot), ""
        )
    )
