"""A keyed permutation of mixed-radix numbers, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    left,
    lit,
    sequence,
    sha2,
    transform,
    when,
)

PASSES = 10


def permute(digits: Column, radices: Column, secret: Column, tweak: Column) -> Column:
    """Map digits to new digits with the same radices, bijectively for each secret and tweak.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds
    a keyed SHA-256 of one half to each digit of the other, modulo the digit's radix. Every result
    therefore lies in the domain, whatever its size, and no cycle walking is needed.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_digit(digit: Column, position: Column) -> Column:
            other_half = F.filter(state, lambda _, i: ~is_active(i))
            parts = (secret, tweak, radices, round_number, position, other_half)
            digest = sha2(concat_ws("|", *[part.cast("string") for part in parts]), 256)
            shift = conv(left(digest, lit(15)), 16, 10).cast("bigint")
            return when(
                is_active(position), (digit + shift) % radices[position]
            ).otherwise(digit)

        return transform(state, shift_digit)

    rounds = sequence(lit(1), lit(PASSES))
    return aggregate(rounds, digits.cast("array<bigint>"), apply_round).cast(
        "array<int>"
    )
