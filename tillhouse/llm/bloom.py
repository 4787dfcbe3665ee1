"""A Bloom filter built with Spark and broadcast to Python tasks to drop non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import checkpoint_and_count

CELLS_PER_KEY = 4

# Cap the filter at 32 MiB. More keys raise the false positive rate, but the downstream join removes those rows.
MAX_CELLS = 1 << 22

# Each key sets four bits in one 64-bit cell. Its low bits select the cell; the six bits at each shift select a bit.
HASH_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter over the 64-bit hashes in the single column of ``keys``. False positives are possible."""

    def __init__(self, keys: DataFrame):
        keys, num_keys = checkpoint_and_count(keys.toDF("key"))
        cells = np.zeros(
            min(1 << (num_keys * CELLS_PER_KEY).bit_length(), MAX_CELLS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in HASH_BIT_SHIFTS
        )
        cell_masks = (
            keys.groupBy(F.pmod("key", F.lit(len(cells))))
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        self._cells = keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter. There are no false negatives."""
        cells = self._cells.value
        cell_masks = cells[hashes.view(np.int64) & (len(cells) - 1)]
        candidates = np.flatnonzero(cell_masks)
        for shift in HASH_BIT_SHIFTS:
            candidates = candidates[
                (cell_masks[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1
                == 1
            ]
        return candidates
