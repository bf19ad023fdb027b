"""Streaming state that tracks the latest event for each (user, movie) pair in a group."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from reeltally.kernels.arrays import run_starts

WITHDRAWN, NO_EVENT = 0, -1

_EVENT_COLUMNS = ["user_id", "movie_id", "at", "event_id", "stars"]
_CHANGE_COLUMNS = pd.Index(["movie_id", "new", "former"])


def update_rating_state(
    _key: tuple, events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the movie ID and the new and previous rating of each pair whose latest event changed.

    The state holds one row of 64-bit integers per pair, laid out as `_EVENT_COLUMNS`.
    """
    (state_bytes,) = state.getOption or (b"",)
    state_rows = np.frombuffer(state_bytes, "<i8").reshape(-1, len(_EVENT_COLUMNS))
    rows = np.concatenate(
        [state_rows, *(chunk.to_numpy()[:, -len(_EVENT_COLUMNS) :] for chunk in events)]
    )
    # Sort by pair, latest event first. The sort is stable, so stored events precede duplicates.
    order = np.lexsort(~rows.T[::-1])
    user_ids, movie_ids, _, _, stars = rows[order].T
    starts = run_starts(user_ids, movie_ids)
    is_from_state = order < len(state_rows)
    is_updated = ~is_from_state[starts]
    if is_updated.any():
        state.update((rows[order[starts]].astype("<i8").tobytes(),))
        previous_stars = np.maximum.reduceat(
            np.where(is_from_state, stars, NO_EVENT), starts
        )
        changes = np.column_stack([movie_ids[starts], stars[starts], previous_stars])
        yield pd.DataFrame(changes[is_updated], columns=_CHANGE_COLUMNS)
