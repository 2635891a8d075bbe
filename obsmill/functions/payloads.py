"""Payload codecs and checksums.

Well-formed base64, UTF-8 and SHA-2 are handled in the JVM. Spark has no built-in gzip, SHA-3 or
lenient base64 decoder, so only the rows that need those send their bytes to an Arrow UDF.
"""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from obsmill.session import register_module_by_value

# Checksum methods and content encodings that a notification may declare.
SHA2_METHODS = ("sha256", "sha384", "sha512")
SHA3_METHODS = ("sha3-256", "sha3-384", "sha3-512")
DIGEST_METHODS = SHA2_METHODS + SHA3_METHODS
ENCODINGS = ("utf-8", "base64", "gzip")

register_module_by_value(__name__)


def _decode_payload(text: str | None, zipped: bool) -> bytes | None:
    if text is None:
        return None
    try:
        decoded = base64.b64decode(text)
        return gzip.decompress(decoded) if zipped else decoded
    except (ValueError, OSError, EOFError, zlib.error):
        return None


@F.arrow_udf(BinaryType())
def _unpack_texts(texts: pa.Array, zipped: pa.Array) -> pa.Array:
    return pa.array(
        map(_decode_payload, texts.to_pylist(), zipped.to_pylist()), pa.binary()
    )


def _digest(payload: bytes | None, method: str) -> bytes | None:
    return (
        None
        if payload is None
        else hashlib.new(method.replace("-", "_"), payload).digest()
    )


@F.arrow_udf(BinaryType())
def _sha3(payloads: pa.Array, methods: pa.Array) -> pa.Array:
    return pa.array(
        map(_digest, payloads.to_pylist(), methods.to_pylist()), pa.binary()
    )


@F.arrow_udf(BinaryType())
def _decode_and_digest_batch(
    texts: pa.Array, zipped: pa.Array, methods: pa.Array
) -> pa.Array:
    payloads = map(_decode_payload, texts.to_pylist(), zipped.to_pylist())
    return pa.array(map(_digest, payloads, methods.to_pylist()), pa.binary())


def _decode_in_jvm(encoding: Column, value: Column) -> tuple[Column, Column]:
    """Return the bytes decoded in the JVM and the text that needs the Python fallback."""
    is_base64 = encoding == "base64"
    is_gzip = encoding == "gzip"
    is_well_formed = (F.octet_length(value) % 4 == 0) & value.rlike(
        r"\A[\p{Alnum}+/]*+={0,2}\z"
    )
    decoded = F.when(encoding.isin("utf-8", "utf8"), value.cast("binary"))
    undecoded = F.when(is_gzip | (is_base64 & ~is_well_formed), value)
    return decoded.when(is_base64 & is_well_formed, F.unbase64(value)), undecoded


def decode_content(encoding: Column, value: Column) -> Column:
    """Decode inline content to bytes, or null on failure. `encoding` must be lowercase."""
    decoded, undecoded = _decode_in_jvm(encoding, value)
    return decoded.otherwise(_unpack_texts(undecoded, encoding == "gzip"))


def content_checksum(
    fetched: Column, encoding: Column, value: Column, method: Column
) -> Column:
    """Compute the `checksum` of the `fetched` bytes, falling back to the inline content.

    This does not depend on the output of `decode_content`, so one Python worker can evaluate both.
    """
    decoded, undecoded = _decode_in_jvm(encoding, value)
    fallback_digest = _decode_and_digest_batch(
        F.when(method.isin(*DIGEST_METHODS), undecoded), encoding == "gzip", method
    )
    return encode_base64(
        F.coalesce(raw_digest(F.coalesce(fetched, decoded), method), fallback_digest)
    )


def raw_digest(payload: Column, method: Column) -> Column:
    """Return the binary digest of `payload`, or null if the lowercase `method` is unknown."""
    sha2 = F.unhex(
        F.call_function("sha2", payload, F.substring(method, 4, 3).try_cast("int"))
    )
    sha3 = _sha3(F.when(method.isin(*SHA3_METHODS), payload), method)
    return F.when(method.isin(*SHA2_METHODS), sha2).otherwise(sha3)


def encode_base64(data: Column) -> Column:
    """Encode as padded, single-line base64. Spark's built-in wraps lines at 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def checksum(payload: Column, method: Column) -> Column:
    """Return the base64-encoded digest that a notification should declare for `payload`."""
    return encode_base64(raw_digest(payload, method))
