"""Keyed hashing for pseudonymizing identifiers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = hashlib.sha256().block_size
_PAD_BYTES = {"inner": 0x36, "outer": 0x5C}


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``text`` (RFC 2104).

    The key is passed as a single-row DataFrame because a literal would appear in query plans and
    leak into event logs.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")
    pads = spark.createDataFrame(
        pa.table(
            {
                name: [bytes(b ^ pad for b in padded_key)]
                for name, pad in _PAD_BYTES.items()
            }
        )
    )
    inner_hash = F.sha2(
        F.concat(pads.select("inner").scalar(), text.cast("binary")), 256
    )
    return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(inner_hash)), 256)
