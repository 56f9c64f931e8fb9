"""Pack several short string columns into one value to reduce shuffle size.

The strings are concatenated as bytes, and their lengths are bit-packed into one bigint. Rows whose
strings are too long to pack fall back to an array. Both encodings are lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_LENGTHS = "_text_lengths"
_JOINED = "_joined_texts"
_LOOSE = "_loose_texts"
_LENGTH_BITS = 7
_MAX_PACKED_COLUMNS = 64 // _LENGTH_BITS
_NULL_LENGTH = 2**_LENGTH_BITS - 1


def pack_texts(columns: Sequence[str]) -> list[Column]:
    """Return the temporary columns that encode the given string columns."""
    if len(columns) > _MAX_PACKED_COLUMNS:
        raise ValueError(
            f"at most {_MAX_PACKED_COLUMNS} texts can be packed, not {len(columns)}"
        )
    lengths = F.lit(0).cast("bigint")
    for name in reversed(columns):
        length = F.coalesce(F.octet_length(name), F.lit(_NULL_LENGTH))
        lengths = F.shiftleft(lengths, _LENGTH_BITS).bitwiseOR(length)
    concatenated = F.concat_ws("", *columns)
    is_packable = F.octet_length(concatenated) < _NULL_LENGTH
    return [
        F.when(~is_packable, F.array(*columns)).alias(_LOOSE),
        lengths.alias(_LENGTHS),
        F.when(is_packable, concatenated).cast("binary").alias(_JOINED),
    ]


def unpack_texts(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name passed to ``pack_texts`` to the expression that decodes it."""

    def unpack_column(index: int) -> Column:
        lengths = F.col(_LENGTHS)
        shift = index * _LENGTH_BITS
        length = F.shiftright(lengths, shift).bitwiseAND(_NULL_LENGTH)
        # Sum the preceding lengths: modulo 127, a number equals the sum of its base-128 digits,
        # and the null sentinel (127) contributes 0.
        offset = lengths.bitwiseAND(2**shift - 1) % _NULL_LENGTH
        text = F.substring(_JOINED, offset.cast("int") + 1, length.cast("int")).cast(
            "string"
        )
        return F.coalesce(F.when(length != _NULL_LENGTH, text), F.get(_LOOSE, index))

    return {name: unpack_column(index) for index, name in enumerate(columns)}
