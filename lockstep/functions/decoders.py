"""Vectorized Arrow UDFs for decoding steps that have no Spark built-in."""

import gzip
import html
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Matches one entity as `html.unescape` does. That function decodes each independently and leaves other text unchanged.
_ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[^\t\n\f <&#;]{1,32});?"
_ENTITIES_PER_SLICE = 16_384


@F.arrow_udf(BinaryType())
def gunzip(contents: pa.Array) -> pa.Array:
    """Decompress gzip bytes, returning null for null, corrupt or truncated input."""

    def try_decompress(content: bytes) -> bytes | None:
        try:
            return gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return None

    return pa.array(
        [content and try_decompress(content) for content in contents.to_pylist()],
        pa.binary(),
    )


def decode_entities(text: str) -> Column:
    """Decode named and numeric HTML entities in a text column.

    Only the entities are sent to the Python worker. Batches of thousands of full texts would exhaust its memory.
    """
    entities = _unescape(F.regexp_extract_all(text, F.lit(_ENTITY), 0))
    segments = F.zip_with(
        F.split(text, _ENTITY),
        entities,
        lambda prefix, entity: F.concat_ws("", prefix, entity),
    )
    return F.array_join(segments, "")


@F.arrow_udf(ArrayType(StringType()))
def _unescape(entities: pa.Array) -> pa.Array:
    """Decode each row's array of HTML entities.

    A batch may contain millions of entities, which would use several times as much memory as Python objects.
    They stay in Arrow instead, and only distinct values are converted, one slice at a time.
    """
    values = entities.values
    slices = (
        values.slice(start, _ENTITIES_PER_SLICE)
        for start in range(0, len(values), _ENTITIES_PER_SLICE)
    )
    decoded = pa.chunked_array(map(_unescape_slice, slices), pa.string())
    return pa.ListArray.from_arrays(entities.offsets, decoded.combine_chunks())


def _unescape_slice(entities: pa.Array) -> pa.Array:
    encoded = entities.dictionary_encode()
    decoded = [html.unescape(entity) for entity in encoded.dictionary.to_pylist()]
    return pa.array(decoded, pa.string()).take(encoded.indices)
