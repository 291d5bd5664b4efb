"""A Bloom filter of bounded size, built by Spark and probed inside tasks.

The filter is blocked: all bits of a key lie in one 64-bit word.  It only ever
spares later steps rows that cannot match, so where the keys outgrow the size
limit, more rows pass and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: 64 MB, for 32 million keys at the full number of bits.
MAX_BLOCKS = 1 << 23
PROBES = 4


class BloomFilter:
    """Says of 64-bit hashes whether they may be among its keys."""

    def __init__(self, blocks: np.ndarray) -> None:
        self.blocks = blocks

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.zeros(hashes.shape, np.uint64)
        for i in range(PROBES):
            mask |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
        found = self.blocks[((hashes >> np.uint64(6 * PROBES)) & np.uint64(len(self.blocks) - 1)).astype(np.int64)]
        return (found & mask) == mask


def build(keys: DataFrame, count: int) -> BloomFilter:
    """The filter of a table's ``hash`` column (long), sized for ``count`` keys.

    Executors reduce the keys to the filter's words, the only thing that
    reaches the driver.
    """
    size = min(MAX_BLOCKS, 1 << max(0, count * BITS_PER_KEY // 64 - 1).bit_length())
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {6 * i}) & 63 as int))"))
    block = F.expr(f"cast(shiftrightunsigned(hash, {6 * PROBES}) & {size - 1} as int)")
    words = keys.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("mask")).toArrow()
    blocks = np.zeros(size, np.uint64)
    blocks[words["block"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return BloomFilter(blocks)
