"""Sequential, greedy resolution of key conflicts between rows."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa

from tablework.tasks.files import iter_rows


def grant_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept each row whose non-null keys do not conflict with an earlier accepted row in its group.

    Input rows are (label, turn, *keys) and must be sorted by group label, then by sequence number
    (`turn`). Yields batches of the accepted sequence numbers.
    """

    def iter_accepted_seq_nos() -> Iterator[int]:
        for _, group in groupby(iter_rows(batches), itemgetter(0)):
            claimed_keys = set()
            for _, seq_no, *keys in group:
                row_keys = {
                    (index, key) for index, key in enumerate(keys) if key is not None
                }
                if claimed_keys.isdisjoint(row_keys):
                    claimed_keys |= row_keys
                    yield seq_no

    for seq_nos in batched(iter_accepted_seq_nos(), 10_000):
        yield pa.record_batch({"turn": pa.array(seq_nos, pa.int64())})
