"""Join on keys that include a date, shuffling only the dates that require it.

A batch has many rows for a few dates and a few late-arriving rows for nearly every other date. A
plain join would shuffle all of those dates. These operators count the batch's rows per date and
broadcast its *sparse* dates, up to a fixed size limit, to join them during the scan.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, floor, isnull, octet_length

from carelens.functions.dates import is_in_dates
from carelens.operators.skew import HotKeys, can_broadcast, salted_join

# Keys of KEY_BYTES or more count as multiple keys, so the limit also bounds the size in bytes.
MOST_BROADCAST_KEYS = 1_000_000
KEY_BYTES = 32

# A sparse date has at most this fraction of the largest date's rows.
SPARSE_DATE_FRACTION = 0.2


def prune_to_batch(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Prune `history` to a superset of the rows whose key is in `batch`, without shuffling it.

    Dates absent from the batch are not read. A history small enough to broadcast is not worth
    pruning and is returned unchanged.
    """
    if can_broadcast(history):
        return history
    sparse_dates, dense_dates = _split_sparse_dense_dates(batch, keys, date_col)
    dense_df = history.filter(is_in_dates(date_col, dense_dates))
    if not sparse_dates:
        return dense_df
    sparse_keys = broadcast(
        batch.filter(is_in_dates(date_col, sparse_dates)).select(*keys)
    )
    sparse_df = history.filter(is_in_dates(date_col, sparse_dates)).join(
        sparse_keys, list(keys), "left_semi"
    )
    return dense_df.unionByName(sparse_df)


def join_by_date(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a narrow lookup table like `salted_join`, shuffling only the rows on its dense dates."""
    if can_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    sparse_dates, dense_dates = _split_sparse_dense_dates(lookup, keys, date_col)
    is_dense = is_in_dates(date_col, dense_dates)
    shuffle_joined = salted_join(
        df.filter(is_dense), lookup.filter(is_dense), keys, how, hot
    )
    broadcast_joined = df.filter(~is_dense | isnull(date_col)).join(
        broadcast(lookup.filter(is_in_dates(date_col, sparse_dates))), list(keys), how
    )
    return shuffle_joined.unionByName(broadcast_joined)


def _split_sparse_dense_dates(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> tuple[list[datetime.date], list[datetime.date]]:
    key_bytes = octet_length(concat_ws("", *(key for key in keys if key != date_col)))
    sizes_df = df.groupBy(date_col).agg(F.sum(floor(key_bytes / KEY_BYTES) + 1))
    sizes = sorted((size, day) for day, size in sizes_df.dropna().collect())
    sparse_dates = []
    dense_dates = []
    broadcast_budget = MOST_BROADCAST_KEYS
    for size, day in sizes:
        broadcast_budget -= size
        is_sparse = (
            broadcast_budget >= 0 and size <= SPARSE_DATE_FRACTION * sizes[-1][0]
        )
        (sparse_dates if is_sparse else dense_dates).append(day)
    return sparse_dates, dense_dates
