"""A compact test for the keys of a table, to drop most other rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: The largest test has two to this power bits, 16 MB; with more keys it lets more other rows pass.
MOST_BITS = 27


def key_filter(keys: DataFrame, most_bits: int = MOST_BITS) -> Callable[[Column], Column]:
    """A condition that holds for all 64-bit hashes in the only column of ``keys`` and for few others."""
    keys = keys.toDF("key")
    bits = min(most_bits, max(10, (BITS_PER_KEY * keys.count()).bit_length()))
    place = F.shiftrightunsigned("key", 64 - bits)
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        places = (hashes.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
        return pd.Series((shared.value[places >> 6] >> (places & 63)) & 1 == 1)

    return listed
