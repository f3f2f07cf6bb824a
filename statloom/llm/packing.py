"""Pack documents into training sequences that each contain the same mixture of sources.

Each source is a token queue, scheduled with deficit round-robin (Shreedhar and Varghese 1996). In each round, a queue
is credited its share of one sequence, emits as many whole tokens as its credit covers and carries the remainder over
as its deficit. Documents can be split at any token, so the number of tokens emitted after any round has a closed
form. Each task can therefore compute the deficits for its own rows, and the result matches a sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
)

from statloom.llm.batches import (
    from_binary,
    map_chunks,
    counts_to_offsets,
    to_binary,
    expand_runs,
)
from statloom.llm.corpus import deduplicate_by_doc_id
from statloom.llm.skew import SaltedGroups
from statloom.llm.tokens import Encoder, range_partition, with_global_offsets
from statloom.session import checkpoint, replace_checkpoint

# Credit units per token. Fixed-point credit keeps the schedule in exact integer arithmetic.
UNIT = 1 << 16
PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule, given each queue's token count (``totals``) and credit per round (``quanta``)."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def for_shares(
        cls, totals: np.ndarray, shares: Sequence[float], window: int
    ) -> RoundRobinSchedule:
        """Schedule ``window`` tokens per round. The first queues get ``shares``; the others split the rest by size."""
        other_totals = totals[len(shares) :]
        other_share = 1 - sum(shares)
        if (
            min(shares, default=1) <= 0
            or other_share < -1e-9
            or (other_totals.any() and other_share < 1e-9)
        ):
            raise ValueError(
                "Proportions must be positive, sum to at most 1 and leave room for the unnamed sources."
            )
        weights = np.r_[
            shares, other_share * other_totals / max(other_totals.sum(), 1)
        ] * (totals > 0)
        quanta = np.maximum(window * UNIT * weights / (weights.sum() or 1), 1).astype(
            np.int64
        )
        quanta[quanta.argmax()] += window * UNIT - quanta.sum()
        return cls(totals, quanta)

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``token_idx``."""
        return ((token_idx + 1) * UNIT - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue emits in its first ``rounds`` rounds. The division remainder is its deficit."""
        active_rounds = np.minimum(
            rounds, self.round_of(queue, self.totals[queue] - 1) + 1
        )
        return np.minimum(
            active_rounds * self.quanta[queue] // UNIT, self.totals[queue]
        )

    def turns(
        self, queue: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges by round and return each split's range index, first token, length and output offset."""
        first_round = self.round_of(queue, begin)
        range_idx, step = expand_runs(
            np.minimum(self.round_of(queue, end - 1) - first_round + 1, end - begin)
        )
        queue, begin, end = queue[range_idx], begin[range_idx], end[range_idx]
        # A queue credited less than one token per round emits nothing in some rounds, so skip those.
        rounds = np.maximum(
            first_round[range_idx] + step, self.round_of(queue, begin + step)
        )
        already_sent = self.sent(queue, rounds)
        low = np.maximum(already_sent, begin)
        high = np.minimum(self.sent(queue, rounds + 1), end)
        turn_offset = sum(
            self.sent(other, rounds + (other < queue))
            for other in np.flatnonzero(self.totals)
        )
        return range_idx, low, high - low, turn_offset + low - already_sent


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 2048,
    proportions: Mapping[str, float] | None = None,
    max_queues: int = 128,
) -> DataFrame:
    """Split documents into pieces: ``(doc_id, source, doc_tokens, start, length, sequence_id, offset, ids)``.

    ``ids`` are little-endian unsigned 32-bit integers, and every token belongs to exactly one piece. All sequences
    except the last have ``window`` tokens. Sources listed in ``proportions`` get that share of each sequence until
    they are exhausted. The others split the remainder by size, so by default every sequence has the corpus mixture.
    Documents within a source are ordered by id. The listed sources and the ``max_queues`` largest by token count get
    dedicated queues. All remaining sources share one queue, with their documents interleaved so that they are consumed
    at the same relative rate. Large sources are distributed across many tasks.

    Null text is treated as empty and encodes to just the end token. A null source is treated as "". Null and duplicate
    ids are handled as in :func:`deduplicate_by_doc_id`, other columns are ignored, and empty input produces no pieces.
    """
    if window < 1:
        raise ValueError("A sequence needs room for a token.")
    proportions = dict(proportions or {})
    deduplicated = deduplicate_by_doc_id(docs).selectExpr(
        "bigint(doc_id) as doc_id",
        "ifnull(string(source), '') as source",
        "ifnull(text, '') as text",
    )
    top_sources = (
        deduplicated.groupBy("source")
        .count()
        .orderBy(desc("count"), "source")
        .take(max_queues + 1)
    )
    sources = list(dict.fromkeys([*proportions, *(row.source for row in top_sources)]))
    queued = _assign_queue(deduplicated, sources)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode_slice(batches):
            yield batch.append_column("ids", to_binary(ids, offsets))

    schema = "doc_id long, source string, queue int, slice int, n_tokens long, start long, ids binary"
    encoded = checkpoint(
        range_partition(queued, "queue", "source", "doc_id").mapInArrow(encode, schema)
    )
    if len(top_sources) > max_queues:
        sources, encoded = _reassign_queues(encoded, list(proportions), max_queues)
    queue_sizes = dict(encoded.groupBy("queue").agg(F.sum("n_tokens")).collect())
    totals = np.array([queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)])
    schedule = RoundRobinSchedule.for_shares(totals, list(proportions.values()), window)
    dtype = encoder.dtype
    return map_chunks(
        with_global_offsets(encoded),
        "ids",
        lambda batch: _pieces(batch, dtype, schedule, window),
        PIECE_SCHEMA,
    )


def _assign_queue(df: DataFrame, sources: list[str]) -> DataFrame:
    """Set ``queue`` to the source's index in ``sources``, or to ``len(sources)`` if it is not listed."""
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return df.withColumn("queue", pmod(position - 1, lit(len(sources) + 1)).cast("int"))


def _reassign_queues(
    encoded: DataFrame, named_sources: list[str], max_queues: int
) -> tuple[list[str], DataFrame]:
    """Reassign queues by token count and return the sources with dedicated queues and the repartitioned documents.

    Within a queue, documents are ordered by the fraction of their source's tokens that precede their midpoint.
    """
    by_source = SaltedGroups(with_global_offsets(encoded), ["source"], ["doc_id"])
    source_stats = checkpoint(
        by_source.summary(origin=F.min("start"), mass=F.sum("n_tokens"))
    )
    top_sources = source_stats.orderBy(desc("mass"), "source").take(max_queues)
    sources = list(
        dict.fromkeys([*named_sources, *(row.source for row in top_sources)])
    )
    with_progress = by_source.join(source_stats).withColumn(
        "progress", expr("(start - origin + n_tokens / 2) / mass")
    )
    partitioned = range_partition(
        _assign_queue(with_progress, sources), "queue", "progress", "doc_id"
    ).select(*encoded.columns)

    def recompute_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            starts = batch_offset + counts_to_offsets(batch["n_tokens"].to_numpy())
            yield batch.set_column(
                batch.schema.get_field_index("start"), "start", pa.array(starts[:-1])
            )
            batch_offset = starts[-1]

    return sources, replace_checkpoint(
        encoded, partitioned.mapInArrow(recompute_offsets, encoded.schema)
    )


def _pieces(
    batch: pa.RecordBatch, dtype: np.dtype, schedule: RoundRobinSchedule, window: int
) -> tuple:
    queue = batch["queue"].to_numpy()
    n_tokens = batch["n_tokens"].to_numpy()
    doc_start = batch["start"].to_numpy() - counts_to_offsets(schedule.totals)[queue]
    doc_idx, token_idx, length, offset = schedule.turns(
        queue, doc_start, doc_start + n_tokens
    )

    turn_idx, step = expand_runs((offset + length - 1) // window - offset // window + 1)
    doc_idx, token_idx, length, offset = (
        doc_idx[turn_idx],
        token_idx[turn_idx],
        length[turn_idx],
        offset[turn_idx],
    )
    sequence_id = offset // window + step
    low = np.maximum(offset, sequence_id * window)
    high = np.minimum(offset + length, (sequence_id + 1) * window)
    # The pieces cover the documents' token ids contiguously and in order.
    ids = to_binary(
        from_binary(batch["ids"], dtype)[0].astype("<u4"), counts_to_offsets(high - low)
    )
    start = token_idx - doc_start[doc_idx] + low - offset
    doc_columns = (
        batch[name].take(doc_idx) for name in ("doc_id", "source", "n_tokens")
    )
    return *doc_columns, start, high - low, sequence_id, low - sequence_id * window, ids


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad pieces into ``(sequence_id, n_tokens, boundaries, ids)``. Boundaries are piece offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )
