"""Broadcast a tokenizer to the workers."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tablework.llm.documents import configure_arrow_batch_size
from tablework.llm.kernels.pieces import Encoder, PieceCache

# Maximum number of pre-tokens cached per worker. A full cache takes about 130 MB.
CACHE_ENTRIES = 1 << 21
MAX_TOKENIZER_BYTES = 1 << 27


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer file read on the driver and broadcast so that executors need no local copy."""

    def __init__(
        self, spark: SparkSession, path: str, cache_entries: int = CACHE_ENTRIES
    ):
        file = Path(path)
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        configure_arrow_batch_size(spark)
        source = (file.suffix, file.read_bytes())
        self.id_count = Encoder(*source).id_count
        self._cache_entries = cache_entries
        self._shared = spark.sparkContext.broadcast({"source": source})

    def worker_cache(self) -> PieceCache:
        """Return this worker's cache, which is stored on the broadcast value so that it persists across tasks."""
        state = self._shared.value
        if "cache" not in state:
            state["cache"] = PieceCache(Encoder(*state["source"]), self._cache_entries)
        return state["cache"]
