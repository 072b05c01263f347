"""Decode saved HTML files whose encodings are mixed and sometimes declared incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, decode, is_valid_utf8, lower, translate, when

from macrofeeds.functions.text import strip_bom

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"

# Spark cannot decode Windows-1252. It differs from Latin-1 only in these bytes, five of which
# it leaves undefined.
_CP1252_CHARS = {
    chr(byte): bytes([byte]).decode(WINDOWS_1252, "ignore")
    for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = "".join(byte for byte, decoded in _CP1252_CHARS.items() if decoded)
_CP1252_UNDEFINED = "".join(
    byte for byte, decoded in _CP1252_CHARS.items() if not decoded
)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Add each file's decoded `text` and the `encoding` used to decode it.

    The declared `charset` is used if it is Latin-1 or Windows-1252, and UTF-8 otherwise. Content
    that is invalid in that encoding falls back to Latin-1, which is lossless.
    """
    charset = lower("charset")
    encoding = col("encoding")
    as_latin1 = decode("content", LATIN_1)
    as_utf8 = col("content").cast("string")
    resolved_encoding = (
        when(
            (charset == WINDOWS_1252) & ~as_latin1.rlike(f"[{_CP1252_UNDEFINED}]"),
            charset,
        )
        .when(charset.isin(LATIN_1, WINDOWS_1252) | ~is_valid_utf8(as_utf8), LATIN_1)
        .otherwise(UTF_8)
    )
    text = (
        when(encoding == UTF_8, strip_bom(as_utf8))
        .when(encoding == LATIN_1, as_latin1)
        .otherwise(
            translate(as_latin1, _CP1252_DEFINED, "".join(_CP1252_CHARS.values()))
        )
    )
    return files_df.withColumn("encoding", resolved_encoding).withColumn("text", text)
