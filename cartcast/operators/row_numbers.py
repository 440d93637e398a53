"""Bit-packing of one small integer per row, so the values can be joined to a wide log without shuffling it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, join_lookup

_WORD_BITS = 64
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(32))


@dataclass(frozen=True)
class PackedNumbers:
    """Bit-packed integers of width ``bits``, indexed by row_seq. Each lookup row covers one row_seq range."""

    lookup: Lookup
    bits: int

    @classmethod
    def of(cls, df: DataFrame, value: Column, largest: int) -> "PackedNumbers":
        """Bit-pack each row's ``value``, which must be between 0 and ``largest``."""
        bits = max(largest, 1).bit_length()
        indexed_df = df.select(
            *_bitmap_position_columns(bits), value.cast("bigint").alias("_number")
        )
        words_df = indexed_df.groupBy("_span", "_word").agg(
            F.expr("bit_or(shiftleft(_number, _shift)) AS _packed"),
            F.expr(
                "bit_count(bit_or(shiftleft(1L, _shift))) <=> count(*) AS _is_exact"
            ),
        )
        columns = [
            F.expr(f"max(if(_word = {i}, _packed, NULL)) AS {name}")
            for i, name in enumerate(_WORD_COLUMNS)
        ]
        return cls(
            Lookup.of(
                words_df.groupBy("_span").agg(
                    *columns, F.expr("every(_is_exact) AS _is_exact")
                )
            ),
            bits,
        )

    def is_usable(self) -> bool:
        """Return whether the lookup can be broadcast and every packed row had a unique, non-null row_seq."""
        return (
            self.lookup.fits_broadcast()
            and self.lookup.table.filter("NOT _is_exact").isEmpty()
        )

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Unpack the values into ``output_col``. ``df`` must hold the rows they were packed for."""
        joined_df = join_lookup(
            df.select("*", *_bitmap_position_columns(self.bits)), self.lookup, ["_span"]
        )
        when_clauses = " ".join(
            f"WHEN {i} THEN {column}" for i, column in enumerate(_WORD_COLUMNS)
        )
        value = F.expr(
            f"shiftrightunsigned(CASE _word {when_clauses} END, _shift) & {2**self.bits - 1}"
        )
        return joined_df.select(*df.columns, value.alias(output_col))


def _bitmap_position_columns(bits: int) -> list[Column]:
    values_per_word = _WORD_BITS // bits
    values_per_span = values_per_word * len(_WORD_COLUMNS)
    return [
        F.expr(
            f"row_seq div {values_per_span} - int(row_seq % {values_per_span} < 0) AS _span"
        ),
        F.expr(f"int(pmod(row_seq, {values_per_span}) div {values_per_word}) AS _word"),
        F.expr(f"int(pmod(row_seq, {values_per_word})) * {bits} AS _shift"),
    ]
