"""Homomorphic document fingerprints: sums of vectors hashed from paragraphs, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 32-bit sums of whole-paragraph hashes, which decide equality.
IDENTITY_LANES = 8
#: Phrases, about three words long, end with a line, after a vowel, or after anything but a small Latin letter. The text
#: itself decides where, so an edit changes only the phrases around it, and moving a line changes none. The pattern looks back only
#: where it has found white space, which spares most characters the slow part.
PHRASE_END = r"[\n ](?<=\n|[^\nb-df-hj-np-tv-z] )"
#: Phrases whose bits are counted in bytes, eight counts in each long, before they are added to the wide lanes.
COUNTED = 127
#: Sums of phrase hashes, two 32-bit lanes in each long, which measure likeness.
CONTENT_LONGS = 32
_LOW = 0xFFFFFFFF
_EVERY_BYTE = 0x0101010101010101
_BOTH_BYTES = 0x000000FF000000FF


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """The fingerprint of every text, as an array of longs; ``keys`` must identify the rows and are returned.

    A fingerprint is the sum over the text's paragraphs (lines) of a vector hashed from each, every lane modulo
    2**32. So it does not depend on the order of paragraphs; adding or taking away a paragraph adds or
    subtracts that paragraph's fingerprint (see ``combined``). The first lanes hash whole paragraphs: texts with
    the same paragraphs have equal ones, others practically never. Further lanes count bits of phrase hashes, so that
    texts with common phrases have similar ones. A null text counts as empty, which is one empty paragraph.
    """
    def identity(lane: int) -> Column:
        return F.aggregate("_paragraphs", F.lit(0).cast("long"), lambda done, paragraph: (
            done + F.xxhash64(F.lit(lane), paragraph).bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW)))

    whole = texts.select(*keys, F.coalesce(text_column, F.lit("")).alias("_text")).withColumn("_paragraphs", F.split("_text", "\n"))
    whole = whole.withColumn("_identity", F.array(*map(identity, range(IDENTITY_LANES))))
    phrases = whole.select(*keys, "_identity", F.posexplode(F.split("_text", PHRASE_END)).alias("_number", "_phrase")).select(
        *keys, "_identity", F.floor(F.col("_number") / COUNTED).alias("_chunk"), F.xxhash64("_phrase").alias("_hash"))
    counted = phrases.groupBy(*keys, "_identity", "_chunk").agg(F.count("*").alias("_count"), *(
        F.sum(F.shiftrightunsigned("_hash", bit).bitwiseAND(F.lit(_EVERY_BYTE))).alias(f"_bits{bit}") for bit in range(8)))
    content = [F.sum(F.shiftrightunsigned(f"_bits{lane % 8}", lane // 8 * 8).bitwiseAND(F.lit(_BOTH_BYTES)))
               for lane in range(CONTENT_LONGS)]
    sums = counted.groupBy(*keys, "_identity").agg(F.sum("_count").alias("_count"), *(
        lane.alias(f"_lane{i}") for i, lane in enumerate(content)))
    return sums.select(*keys, F.concat("_identity", F.array("_count", *(f"_lane{i}" for i in range(CONTENT_LONGS)))).alias("fingerprint"))


def combined(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both texts, or with ``sign=-1`` of the left without those of the right."""
    def lane(a: Column, b: Column) -> Column:
        low = (a.bitwiseAND(F.lit(_LOW)) + sign * b.bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(_LOW))
        high = (F.shiftrightunsigned(a, 32) + sign * F.shiftrightunsigned(b, 32)).bitwiseAND(F.lit(_LOW))
        return F.shiftleft(high, 32).bitwiseOR(low)
    return F.zip_with(left, right, lane)


def as_text(fingerprint: Column) -> Column:
    """Printable form: 16 hexadecimal digits for each long."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda lane: F.lpad(F.hex(lane), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of the larger text's phrases that both texts have, 0 to 1; 1 for equal fingerprints.

    The estimate comes from the fingerprints alone; for unlike texts it is 0 give or take about an eighth.
    """
    def signed(fingerprint: Column) -> Column:
        count = F.element_at(fingerprint, IDENTITY_LANES + 1)
        longs = F.slice(fingerprint, IDENTITY_LANES + 2, CONTENT_LONGS)
        return F.concat(F.transform(longs, lambda x: (2 * x.bitwiseAND(F.lit(_LOW)) - count).cast("double")),
                        F.transform(longs, lambda x: (2 * F.shiftrightunsigned(x, 32) - count).cast("double")))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(signed(a), signed(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    larger = F.greatest(product(left, left), product(right, right))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(left, right) / F.when(larger > 0, larger)))
    return F.when(left == right, F.lit(1.0)).otherwise(F.coalesce(share, F.lit(0.0)))
