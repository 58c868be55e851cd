"""Keccak-256, the hash that identifies events and functions on chain.

Its padding differs from the standardised SHA3-256, so neither Spark nor ``hashlib`` provides it.
It is computed once per ABI item, never per log.
"""

from __future__ import annotations

_BLOCK_BYTES = 136
_LANE_MASK = 2**64 - 1


def keccak256(message: bytes) -> bytes:
    """Return the 32-byte digest of a message."""
    padded = bytearray(message + b"\x01" + bytes(-(len(message) + 1) % _BLOCK_BYTES))
    padded[-1] |= 0x80
    lanes = [0] * 25
    for start in range(0, len(padded), _BLOCK_BYTES):
        block = int.from_bytes(padded[start : start + _BLOCK_BYTES], "little")
        lanes = _permute(
            [lane ^ (block >> 64 * i & _LANE_MASK) for i, lane in enumerate(lanes)]
        )
    return b"".join(lane.to_bytes(8, "little") for lane in lanes[:4])


def signature_hash(signature: str) -> str:
    """Return the hex digest of a signature such as ``Transfer(address,address,uint256)``."""
    return "0x" + keccak256(signature.encode()).hex()


def _rotate(lane: int, bits: int) -> int:
    return (lane << bits | lane >> 64 - bits) & _LANE_MASK


def _permute(lanes: list[int]) -> list[int]:
    """Apply Keccak-f[1600] as specified in FIPS 202; lane (x, y) is at index ``x + 5 * y``."""
    lfsr = 1
    for _ in range(24):
        parity = [
            lanes[x] ^ lanes[x + 5] ^ lanes[x + 10] ^ lanes[x + 15] ^ lanes[x + 20]
            for x in range(5)
        ]
        lanes = [
            lane ^ parity[(i - 1) % 5] ^ _rotate(parity[(i + 1) % 5], 1)
            for i, lane in enumerate(lanes)
        ]
        permuted, x, y = list(lanes), 1, 0
        for step in range(1, 25):
            lane = _rotate(lanes[x + 5 * y], step * (step + 1) // 2 % 64)
            x, y = y, (2 * x + 3 * y) % 5
            permuted[x + 5 * y] = lane
        lanes = [
            permuted[row + x]
            ^ (~permuted[row + (x + 1) % 5] & permuted[row + (x + 2) % 5])
            for row in range(0, 25, 5)
            for x in range(5)
        ]
        for bit in range(7):
            lanes[0] ^= (lfsr & 1) << (2**bit - 1)
            lfsr = lfsr << 1 ^ (0x171 if lfsr & 0x80 else 0)
    return lanes
