"""Vectorized word splitting and hashing over flat arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Amount of text a task processes per batch, including a fixed overhead for each row.
MAX_BATCH_BYTES = 2 * 1024**2
_ROW_OVERHEAD_BYTES = 3000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Odd multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocabulary = pc.utf8_lower(self.vocabulary) if fold_case else self.vocabulary
        encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Leading or trailing whitespace produces an empty string, which is dropped.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def hash_spans(
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    base: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Return a rolling hash of each ``hashes[start:stop]``. Each odd base hashes independently."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), base).cumprod(), out=prefix_sums[1:])
    inverse_powers = np.full(
        len(prefix_sums), pow(int(base), -1, 1 << 64), np.uint64
    ).cumprod()
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def map_bounded_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches split at row boundaries to limit the size of ``text``.

    By default Spark sends batches of up to 64 MB, and the JVM and Python worker each hold several
    off-heap copies. This therefore lowers the session's Arrow batch size unless it is already set.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * MAX_BATCH_BYTES)
    return df.mapInArrow(lambda batches: func(_split_batches(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to ``text_cols`` and replace them with its output, described by ``schema``."""
    passthrough = [field for field in df.schema if field.name not in text_cols]
    output_schema = StructType([*passthrough, *StructType.fromDDL(schema)])

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            outputs = func(*(batch[name] for name in text_cols))
            yield pa.record_batch(
                [*(batch[f.name] for f in passthrough), *outputs], output_schema.names
            )

    return map_bounded_batches(df, transform_batches, output_schema)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        sizes = (
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.unique(
            lengths_to_offsets(sizes)[:-1] // MAX_BATCH_BYTES, return_index=True
        )[1]
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]
