"""Compact token id storage: one binary value of unsigned little-endian integers per text.

Spark converts, stores and hashes arrays element by element, but handles a binary value as a unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerkit.llm import ragged


def compacted(token_ids: pa.ListArray, id_bytes: int) -> pa.Array:
    """Pack id lists into binary values. Nulls are not allowed, and ids must fit in ``id_bytes``."""
    offsets = ragged.offsets(token_ids.value_lengths().to_numpy())
    flat_ids = token_ids.flatten().to_numpy().astype(f"<u{id_bytes}")
    return ragged.to_binary_array(flat_ids, offsets).cast(pa.binary())


def expanded(binaries: pa.Array, id_bytes: int) -> pa.ListArray:
    """Unpack binary values into id lists. Inverse of :func:`compacted`."""
    flat_ids, counts = ragged.from_binary_array(binaries, np.dtype(f"<u{id_bytes}"))
    return ragged.to_list_array(flat_ids.astype(np.int32), counts)
