"""A keyed permutation of mixed-radix numbers, implemented as a Spark SQL expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the symbols at even and odd indices.

    Each round shifts every symbol of one half, modulo its radix, by a value derived with SHA-256 from
    the key, the round number and the other half. The output always stays in the input domain, so no
    cycle walking is needed. Subtracting the shifts in reverse round order inverts the permutation.
    """

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Apply the permutation to an array of symbols, each less than its radix. The tweak selects the permutation."""
        key = hashlib.sha256(self.secret.encode()).hexdigest()
        first_round, last_round = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)

        def apply_rounds(radix: Column) -> Column:
            derived_key = F.sha2(
                F.concat_ws("|", F.lit(key), tweak, radix.cast("array<string>")), 256
            )
            initial = symbols.cast("array<bigint>")
            rounds = F.expr(f"sequence({first_round}, {last_round})")
            return let(
                derived_key,
                lambda k: F.aggregate(
                    rounds, initial, lambda acc, n: self._round(acc, n, radix, k)
                ),
            )

        return let(radices, apply_rounds)

    def _round(
        self, symbols: Column, round_number: Column, radices: Column, key: Column
    ) -> Column:
        def is_unchanged(index: Column) -> Column:
            return (index + round_number) % 2 == 1

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(
                symbol - shift if self.inverse else symbol + shift,
                F.get(radices, index),
            )
            return F.when(is_unchanged(index), symbol).otherwise(shifted)

        other_half = F.filter(symbols, lambda _, i: is_unchanged(i)).cast(
            "array<string>"
        )
        seed = F.concat_ws("|", key, round_number, other_half)
        return let(
            seed,
            lambda bound_seed: F.transform(
                symbols, lambda symbol, i: shift_symbol(bound_seed, symbol, i)
            ),
        )
