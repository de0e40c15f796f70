"""Public id codes: an integer's minimal big-endian bytes in unpadded
base32, with 'O' written as '8' and 'I' as '9' so codes read unambiguously.
Built from Spark string and conversion functions, so it runs inside code
generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4648 base32 alphabet, then the two substitutions applied to codes
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SUBSTITUTE_FROM = "OI"
SUBSTITUTE_TO = "89"


def encode_public_code(n: Column) -> Column:
    """Code of a non-negative BIGINT; 0 has no bytes and encodes to ''."""
    h = F.hex(n)
    nbytes = F.ceil(F.length(h) / 2)
    bits = F.lpad(F.conv(h, 16, 2), (nbytes * 8).cast("int"), "0")
    bits = F.when(n == 0, F.lit("")).otherwise(bits)
    padded = F.rpad(bits, (F.ceil(F.length(bits) / 5) * 5).cast("int"), "0")
    groups = F.regexp_extract_all(padded, F.lit("[01]{5}"), 0)
    chars = F.transform(groups, lambda g: F.substring(F.lit(BASE32_ALPHABET), F.conv(g, 2, 10).cast("int") + 1, 1))
    return F.translate(F.array_join(chars, ""), SUBSTITUTE_FROM, SUBSTITUTE_TO)


def decode_public_code(code: Column) -> Column:
    """Inverse of ``encode_public_code`` (BIGINT; NULL for NULL)."""
    plain = F.translate(code, SUBSTITUTE_TO, SUBSTITUTE_FROM)
    chars = F.split(plain, "")
    bits = F.array_join(F.transform(
        F.filter(chars, lambda c: c != ""),
        lambda c: F.lpad(F.conv((F.instr(F.lit(BASE32_ALPHABET), c) - 1).cast("string"), 10, 2), 5, "0")), "")
    nbytes = F.floor(F.length(bits) / 8)
    used = F.substring(bits, 1, (nbytes * 8).cast("int"))
    return F.when(F.length(plain) == 0, F.lit(0).cast("bigint")).otherwise(F.conv(used, 2, 10).cast("bigint"))
