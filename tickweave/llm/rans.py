"""Range asymmetric numeral system coding of token ids in independent, interleaved blocks."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 18
LANES = 2048
# A decoder can start at every so many steps of the lanes instead of at the first.
CHECKPOINT_STEPS = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
HEADER = struct.Struct("<4sIIIIII")
MAGIC = b"RNS1"


@dataclass(frozen=True)
class FrequencyTable:
    """Shares of all symbols in a scale of ``2 ** SCALE_BITS`` slots, and what slots mean."""

    share: np.ndarray
    first: np.ndarray
    slot_symbol: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> FrequencyTable:
        """Every symbol gets a slot, the others follow the counts; the largest one rounds off."""
        slots = 1 << SCALE_BITS
        if len(counts) * 2 > slots:
            raise ValueError(f"at most {slots // 2} symbols fit the frequency scale")
        total = max(int(counts.sum()), 1)
        share = 1 + (counts.astype(np.float64) * (slots - len(counts)) / total).astype(np.int64)
        share[int(np.argmax(share))] += slots - int(share.sum())
        first = np.cumsum(share) - share
        return FrequencyTable(share.astype(np.uint64), first.astype(np.uint64),
                              np.repeat(np.arange(len(counts)), share))


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Code symbols: symbol k belongs to lane ``k % lanes``, and all lanes advance together."""
    count = len(symbols)
    lanes = max(1, min(LANES, count))
    steps = -(-count // lanes)
    state = np.full(lanes, LOW, dtype=np.uint64)
    words: list[np.ndarray] = []
    saved: list[tuple[int, int, np.ndarray]] = []
    written = 0
    limit_shift = np.uint64(63 - SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        part = symbols[step * lanes:(step + 1) * lanes]
        now = state[:len(part)]
        share = table.share[part]
        full = now >= share << limit_shift
        out = (now[full] & np.uint64(0xFFFFFFFF)).astype("<u4")
        now = np.where(full, now >> WORD, now)
        quotient = now // share
        state[:len(part)] = (quotient << SCALE) + (now - quotient * share) + table.first[part]
        words.append(out)
        written += len(out)
        if step and step % CHECKPOINT_STEPS == 0:
            saved.append((step, written, state.copy()))
    body = b"".join(part.tobytes() for part in reversed(words))
    points = b"".join(struct.pack("<II", step, written - behind) + states.tobytes()
                      for step, behind, states in reversed(saved))
    content = state.tobytes() + points + body
    check = zlib.crc32(symbols.astype("<u4").tobytes())
    return HEADER.pack(MAGIC, count, lanes, len(saved), written, check,
                       zlib.crc32(content)) + content


def decode_block(block: bytes, table: FrequencyTable) -> np.ndarray:
    """All symbols of a block; raises ``ValueError`` when a checksum fails."""
    count, lanes, points, _, check = _header(block)
    steps = -(-count // lanes)
    stops = [*range(CHECKPOINT_STEPS, steps, CHECKPOINT_STEPS), steps]
    parts = [decode_section(block, table, section, verify=section == 0)
             for section in range(len(stops))] if count else []
    symbols = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    if zlib.crc32(symbols.astype("<u4").tobytes()) != check:
        raise ValueError("the decoded symbols do not match their checksum")
    return symbols


def decode_section(block: bytes, table: FrequencyTable, section: int, verify: bool = True
                   ) -> np.ndarray:
    """Symbols between two checkpoints, decoded without those before."""
    count, lanes, points, written, _ = _header(block)
    if verify and zlib.crc32(memoryview(block)[HEADER.size:]) != _content_check(block):
        raise ValueError("the block does not match its checksum")
    at, size = HEADER.size, lanes * 8
    step, word = 0, 0
    if section:
        at += size + (section - 1) * (size + 8)
        step, word = struct.unpack_from("<II", block, at)
        at += 8
    state = np.frombuffer(block, np.uint64, lanes, at).copy()
    words = np.frombuffer(block, "<u4", written, HEADER.size + size + points * (size + 8))
    last = min(step + CHECKPOINT_STEPS, -(-count // lanes))
    found = np.empty(min(last * lanes, count) - step * lanes, dtype=np.int64)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    done = 0
    for place in range(step, last):
        active = min(lanes, count - place * lanes)
        now = state[:active]
        slot = now & mask
        symbol = table.slot_symbol[slot]
        now = table.share[symbol] * (now >> SCALE) + slot - table.first[symbol]
        short = np.flatnonzero(now < LOW)
        now[short] = (now[short] << WORD) | words[word:word + len(short)]
        word += len(short)
        state[:active] = now
        found[done:done + active] = symbol
        done += active
    return found


def _header(block: bytes) -> tuple[int, int, int, int, int]:
    magic, count, lanes, points, written, check, _ = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of coded token ids")
    return count, lanes, points, written, check


def _content_check(block: bytes) -> int:
    return HEADER.unpack_from(block)[6]
