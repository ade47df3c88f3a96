"""A language model that predicts text bit by bit using logistic context mixing.

The design follows Mahoney, "Adaptive weighing of context models for lossless data compression" (2005),
and its later logistic variants:

* *Predictors.* For each order, every combination of preceding bytes and bit prefix of the current byte has its own
  slot, which counts the zeros and ones that followed it in the training data.
* *Mixer.* Computes a weighted sum of the predictors' log odds. A gate selects the weight set based on how often
  the longest contexts were seen, and whether they were always followed by the same bit.
* *Refiner.* An adaptive probability map corrects the mixed log odds, conditioned on the current byte's bit prefix.

A prediction depends only on a byte n-gram (*gram*): a byte and the few before it. Spark therefore counts the grams
in the corpus, and everything else is computed once per distinct gram. The mixer and refiner are trained online
(predict, then update) on parallel streams of grams, and the resulting parameters are averaged. Training uses
leave-one-out counts, so that the inputs match those for unseen text. Scoring does not modify the model.

Slots are stored per *successor* (also called a follower): a (context, next byte) pair with the states of that byte's
eight slots. The key is the raw bytes, so contexts never collide and the model grows with the corpus. Successors of
the most frequent contexts are broadcast; the rest stay in an overflow DataFrame and are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from citeloom.llm import arrays
from citeloom.llm.batches import map_chunks, map_rows
from citeloom.llm.frames import checkpoint_step, temp_column_name, with_struct_fields
from citeloom.llm.words import Words
from citeloom.operators.joins import skew_join
from citeloom.sources.scratch import scratch_folder

END_OF_WORD, END_OF_TEXT = b" \n"

# Larger chunks contain more repeated grams, which leaves fewer partial counts to aggregate.
COUNTING_BYTES = 2 << 20

# Slot states are computed in slabs (hash buckets of whole contexts), one per order for this many distinct grams.
SLAB_GRAMS = 1 << 13

# Fixed-point unit for costs, in nats. Summing integers makes the result independent of summation order.
COST_UNIT = 2.0**-24

# Number of grams per online training stream, per training mini-batch, and per scoring batch.
STREAM_GRAMS = 250_000
LEARNING_GRAMS = 512
SCORING_GRAMS = 4_096
LEARNING_RATE = 0.1

# For each of the highest orders, the gate depends on which of these count thresholds the context has reached,
# and on whether it has been followed by both a zero and a one.
EVIDENCE_STEPS = (1, 4, 32)
EVIDENCE_KINDS = 2 * len(EVIDENCE_STEPS) + 1
GATED_ORDERS = 3
GATES = EVIDENCE_KINDS**GATED_ORDERS

# The refiner has a knot at every integer log odds value within this bound, plus an extra one for interpolation.
MAX_LOG_ODDS = 12
REFINER_POINTS = 2 * MAX_LOG_ODDS + 2

# A slot's two counts are quantized to one byte each: exact up to this value, then in steps of six percent.
EXACT_COUNTS = 32
COUNT_OF_CODE = np.concatenate(
    [np.arange(EXACT_COUNTS), EXACT_COUNTS * 1.06 ** np.arange(256 - EXACT_COUNTS)]
)

# One entry per order: sorted successor keys, and a row of eight slot states for each key.
Table = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContextConfig:
    """Context lengths in bytes, and the size limit of the broadcast table.

    The table has at most ``2 ** table_bits`` slots, at three bytes each including keys. Its size never affects results.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    table_bits: int = 24

    def __post_init__(self):
        if not self.orders or list(self.orders) != sorted(
            {order for order in self.orders if 0 <= order <= 7}
        ):
            raise ValueError("orders must ascend within 0 to 7")
        if not 0 <= self.table_bits <= 29:
            raise ValueError("table_bits must be within 0 to 29")

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one gram per modelled byte, packed with the last byte most significant, and each text's offset.

        A text is modelled as its ASCII-lowercased words, each followed by a space, and then an end-of-text marker.
        """
        words = Words(texts, lower=True)
        max_order = self.orders[-1]
        word_offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)
        offsets = word_offsets[words.offsets] + np.arange(len(texts) + 1)
        text_starts = offsets + max_order * np.arange(len(texts) + 1)
        is_modelled = np.ones(text_starts[-1], bool)
        is_modelled[text_starts[:-1, None] + np.arange(max_order)] = False
        space_positions = (
            word_offsets[1:] - 1 + (max_order + 1) * words.texts + max_order
        )
        is_word_byte = is_modelled.copy()
        is_word_byte[space_positions] = is_word_byte[text_starts[1:] - 1] = False

        buffer = np.full(len(is_word_byte) + 8, END_OF_TEXT, np.uint8)
        buffer[space_positions] = END_OF_WORD
        buffer[:-8][is_word_byte] = words.data[words.in_word]
        grams = np.ndarray(len(is_word_byte) - max_order, "<u8", buffer, strides=(1,))[
            is_modelled[max_order:]
        ]
        grams <<= 8 * (7 - max_order)
        return grams, offsets

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Return the successor key for each order and gram: the context, with the last byte in the low eight bits."""
        return np.array(
            [
                (grams << 8) >> (64 - 8 * order) << 8 | grams >> 56
                for order in self.orders
            ]
        )


class Mixer:
    """Gated logistic mixer and refiner, stored in a single flat ``parameters`` array."""

    def __init__(self, orders: int, parameters: np.ndarray | None = None):
        initial_parameters = np.concatenate(
            [np.full(orders * GATES, 1 / orders), np.zeros(256 * REFINER_POINTS)]
        )
        self.parameters = (
            initial_parameters if parameters is None else parameters
        ).astype(np.float32)
        self.usage = np.zeros(len(initial_parameters))
        self._squared_gradients = np.full(len(initial_parameters), 1.0)
        self._weight_sets = GATES * np.arange(orders)[:, None]
        self._refiner_start = orders * GATES
        zeros, ones = np.meshgrid(COUNT_OF_CODE, COUNT_OF_CODE)
        self._log_odds = np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32).ravel()
        evidence = np.digitize(zeros + ones, EVIDENCE_STEPS) + len(EVIDENCE_STEPS) * (
            zeros * ones > 0
        )
        self._evidence = evidence.astype(np.int16).ravel()

    def predict(self, states: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the log odds that each bit is a one, given its slot state for each order and its bit prefix."""
        inputs, weight_idx = self._inputs(states)
        return self._refine(
            (inputs * self.parameters.take(weight_idx)).sum(axis=0), prefixes
        )[0]

    def learn(
        self,
        states: np.ndarray,
        prefixes: np.ndarray,
        bits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Predict ``bits``, then take one AdaGrad step on their log loss, weighted by occurrence ``counts``."""
        inputs, weight_idx = self._inputs(states)
        mixed = (inputs * self.parameters.take(weight_idx)).sum(axis=0)
        refined, knot_idx, fraction = self._refine(mixed, prefixes)
        mixer_error, refiner_error = (
            counts * (bits - 0.5 - np.tanh(logits / 2) / 2)
            for logits in (mixed, refined)
        )
        param_idx = np.vstack([weight_idx, knot_idx, knot_idx + 1])
        gradient_terms = np.vstack(
            [
                inputs * mixer_error,
                (1 - fraction) * refiner_error,
                fraction * refiner_error,
            ]
        )
        gradient = np.bincount(
            param_idx.ravel(), gradient_terms.ravel(), len(self.parameters)
        )
        self._squared_gradients += gradient**2
        self.parameters += LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
        self.usage += np.bincount(param_idx.ravel(), minlength=len(self.parameters))

    def _inputs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predictors' log odds and the indices of the weights selected by the gate."""
        gate = 0
        for evidence in self._evidence.take(states[-GATED_ORDERS:]):
            gate = gate * EVIDENCE_KINDS + evidence
        return self._log_odds.take(states), self._weight_sets + gate

    def _refine(
        self, mixed: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the refined log odds, the parameter index of the lower knot, and the interpolation fraction."""
        mixed = mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        floored = np.floor(mixed)
        knot_idx = (
            prefixes * REFINER_POINTS
            + floored.astype(np.int64)
            + (self._refiner_start + MAX_LOG_ODDS)
        )
        lower = self.parameters.take(knot_idx)
        upper = self.parameters.take(knot_idx + 1)
        fraction = mixed - floored
        return mixed + lower + fraction * (upper - lower), knot_idx, fraction


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the predictors' slot states and the mixer and refiner parameters.

    ``table`` holds the successors of the most frequent contexts, and ``overflow`` holds the rest, if any.
    """

    contexts: ContextConfig
    table: Broadcast
    overflow: DataFrame | None
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, contexts: ContextConfig = ContextConfig()
    ) -> ContextMixingModel:
        """Train on the full text of every row, including duplicates. Empty input gives every bit probability 0.5."""
        spark = docs.sparkSession

        def count_grams(chunk: pa.RecordBatch) -> dict:
            grams, counts = np.unique(
                contexts.grams(chunk["text"])[0], return_counts=True
            )
            return {"gram": grams.view(np.int64), "count": counts}

        with scratch_folder(spark, "grams") as folder:
            partial_counts = map_chunks(
                docs.select("text"),
                count_grams,
                "gram long, count long",
                COUNTING_BYTES,
            )
            grams = checkpoint_step(
                partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
                folder,
            )
            table, overflow = _split_table_and_overflow(
                checkpoint_step(_count_successors(grams, contexts)), contexts
            )
            table = spark.sparkContext.broadcast(table)
            return cls(
                contexts,
                table,
                overflow,
                _train_mixer(grams, contexts, table, overflow),
            )

    def score(self, docs: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add ``score`` (log10 probability of the text), ``n_bytes`` (bytes modelled) and ``bits_per_byte``.

        Text that is null or has no words is scored as just the end-of-text byte. Each row is scored independently and
        without truncation, so identical texts get identical scores. A model with overflow checkpoints and shuffles
        the rows, which uses far less disk with ``keep_text=False``.
        """
        row_id, head_col, tail_col = (
            temp_column_name(docs, f"mixing_{label}")
            for label in ("row", "head", "tail")
        )
        score_chunk = partial(
            _score_chunk,
            self.contexts,
            self.table,
            self.overflow is None,
            self.parameters,
        )
        df = docs.withColumn(
            head_col,
            map_rows(score_chunk, "units long, n_bytes long, rare array<long>", "text"),
        )
        if not keep_text:
            df = df.drop("text")
        cost_units = col(head_col)["units"]
        n_bytes = col(head_col)["n_bytes"]
        if self.overflow is not None:
            df = checkpoint_step(df.withColumn(row_id, monotonically_increasing_id()))
            rare_grams = df.select(
                col(row_id).alias("row"), explode(col(head_col)["rare"]).alias("gram")
            )
            df = df.join(
                self._rare_units(rare_grams).toDF(row_id, tail_col), row_id, "left"
            )
            cost_units += coalesce(tail_col, lit(0))
        results = struct(
            (-cost_units * COST_UNIT / math.log(10)).alias("score"),
            n_bytes.alias("n_bytes"),
            (cost_units * COST_UNIT / math.log(2) / n_bytes).alias("bits_per_byte"),
        )
        return with_struct_fields(df, results).drop(row_id, head_col, tail_col)

    def _rare_units(self, rare: DataFrame) -> DataFrame:
        """Return the total cost (row, units) of the (row, gram) occurrences that the broadcast table cannot score."""
        contexts = self.contexts
        parameters = self.parameters

        def score_stream(
            rows: pa.Table, table: Table, joined: Table | None
        ) -> pa.Table:
            costs = gram_costs(
                contexts,
                table,
                parameters,
                rows["gram"].to_numpy().view(np.uint64),
                joined,
            )
            return pa.table({"gram": rows["gram"], "units": _to_fixed_point(costs)})

        with scratch_folder(rare.sparkSession, "grams") as folder:
            grams = checkpoint_step(rare.select("gram").distinct(), folder)
            # A zero count gives successors unseen in training their states without affecting any others.
            lookup_keys = _overflow_keys(grams, contexts, self.table).selectExpr(
                "predictor", "key", "0L AS count"
            )
            counts = self.overflow.select(*lookup_keys.columns).union(lookup_keys)
            successors = _with_states(counts, self.overflow.count() + grams.count())
            costs = _map_streams(
                grams,
                contexts,
                self.table,
                successors,
                score_stream,
                "gram long, units long",
            )
            scored_grams = skew_join(rare, checkpoint_step(costs, folder), "gram")
            return checkpoint_step(
                scored_grams.groupBy("row").agg(F.sum("units").alias("units"))
            )


def gram_costs(
    contexts: ContextConfig,
    table: Table,
    parameters: np.ndarray,
    grams: np.ndarray,
    joined: Table | None = None,
) -> np.ndarray:
    """Return the negative log-likelihood of each gram's last byte, in nats.

    ``joined`` holds the grams' successors for the contexts that do not fit in ``table``.
    """
    mixer = Mixer(len(contexts.orders), parameters)
    costs = np.empty(len(grams))
    # Sort grams by context to improve the memory locality of lookups.
    for batch_idx in np.split(
        np.argsort(grams << 8), range(SCORING_GRAMS, len(grams), SCORING_GRAMS)
    ):
        prefixes, bits = _expand_bits(_last_bytes(grams[batch_idx]))
        logits = mixer.predict(
            _lookup_states(contexts.keys(grams[batch_idx]), table, joined),
            prefixes.ravel(),
        )
        wrong_bit_logits = logits.reshape(bits.shape) * (1 - 2 * bits).astype(
            np.float32
        )
        costs[batch_idx] = np.log1p(np.exp(wrong_bit_logits)).sum(axis=0, dtype=float)
    return costs


def _score_chunk(
    contexts: ContextConfig,
    table: Broadcast,
    is_whole: bool,
    parameters: np.ndarray,
    chunk: pa.RecordBatch,
) -> dict:
    """For each text, sum the costs of the grams that the broadcast table can score, and list the rest in ``rare``."""
    grams, offsets = contexts.grams(chunk["text"])
    dict_encoded = pa.array(grams).dictionary_encode()
    distinct_grams = dict_encoded.dictionary.to_numpy()
    codes = dict_encoded.indices.to_numpy()
    in_table = np.ones(len(distinct_grams), bool)
    cost_units = np.zeros(len(distinct_grams), np.int64)
    if not is_whole:
        # Checking the longest context is enough: shorter ones are at least as frequent, so they are in the table too.
        in_table = _has_context(table.value[-1][0], contexts.keys(distinct_grams)[-1])
    cost_units[in_table] = _to_fixed_point(
        gram_costs(contexts, table.value, parameters, distinct_grams[in_table])
    )
    rare_idx = np.flatnonzero(~in_table[codes])
    return {
        "units": arrays.run_sums(cost_units[codes], offsets),
        "n_bytes": np.diff(offsets),
        "rare": arrays.list_column(
            grams[rare_idx].view(np.int64), np.searchsorted(rare_idx, offsets)
        ),
    }


def _to_fixed_point(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs / COST_UNIT).astype(np.int64)


def _last_bytes(grams: np.ndarray) -> np.ndarray:
    return (grams >> 56).view(np.int64)


def _expand_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand bytes into (prefixes, bits), one row per bit position. A prefix is a leading 1 and the earlier bits."""
    inclusive_prefixes = (values | 256) >> np.arange(7, -1, -1)[:, None]
    return inclusive_prefixes >> 1, inclusive_prefixes & 1


def _find_nearest_keys(
    known: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each key's longest bit-prefix match in the sorted ``known`` keys, and the XOR of the two."""
    upper = np.searchsorted(known, keys)
    lower = np.maximum(upper - 1, 0)
    upper = np.minimum(upper, len(known) - 1)
    nearest = np.where(known[lower] ^ keys < known[upper] ^ keys, lower, upper)
    return nearest, known[nearest] ^ keys


def _has_context(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.zeros(len(keys), bool)
    sort_idx = np.argsort(keys)
    if len(known):
        found[sort_idx] = _find_nearest_keys(known, keys[sort_idx])[1] < 256
    return found


def _lookup_states(keys: np.ndarray, *tables: Table | None) -> np.ndarray:
    """Look up the eight slot states of each key, per order. The tables must have disjoint contexts.

    Two successors of a context share their slots up to the first bit in which they differ. Any slots that a key
    does not share with its nearest successor have zero counts.
    """
    states = np.zeros((len(keys), 8, keys.shape[1]), np.uint16)
    xor_thresholds = np.uint64(256) >> np.arange(8, dtype=np.uint64)[:, None]
    for table in filter(None, tables):
        for order_states, lookup_keys, (table_keys, table_states) in zip(
            states, keys, table
        ):
            if len(table_keys):
                nearest, xor_distance = _find_nearest_keys(table_keys, lookup_keys)
                order_states |= table_states.take(nearest, axis=0).T * (
                    xor_distance < xor_thresholds
                )
    return states.reshape(len(keys), -1).astype(np.int64)


def _count_successors(grams: DataFrame, contexts: ContextConfig) -> DataFrame:
    """Count all successors in the checkpointed (gram, count) rows. ``predictor`` indexes ``contexts.orders``."""

    def expand_to_keys(chunk: pa.RecordBatch) -> dict:
        keys = contexts.keys(chunk["gram"].to_numpy().view(np.uint64)).view(np.int64)
        predictors = np.arange(len(keys)).repeat(len(chunk))
        return {
            "predictor": predictors,
            "key": keys.ravel(),
            "count": np.tile(chunk["count"], len(keys)),
        }

    return _with_states(
        map_chunks(grams, expand_to_keys, "predictor int, key long, count long"),
        grams.count(),
    )


def _with_states(counts: DataFrame, num_distinct_grams: int) -> DataFrame:
    """Aggregate (predictor, key, count) rows by successor, and add its ``states`` and its context's ``magnitude``.

    A state packs a slot's quantized counts: ones in the high byte and zeros in the low byte. The magnitude
    is the bit length of the context's count.
    """

    def compute_slab_states(rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("slab").sort_by("key")
        keys = rows["key"].to_numpy()
        weights = rows["count"].to_numpy()
        states = np.empty((len(keys), 8), "<u2")
        for bit_pos in range(8):
            slots = np.cumsum(arrays.change_mask(keys >> (8 - bit_pos))) - 1
            sums = np.bincount(
                2 * slots + (keys >> (7 - bit_pos) & 1), weights, 2 * slots[-1] + 2
            ).reshape(-1, 2)
            if bit_pos == 0:
                rows = rows.append_column(
                    "magnitude",
                    pa.array(np.frexp(sums.sum(axis=1))[1][slots], pa.int32()),
                )
            sums /= np.maximum(1, sums.max(axis=1, keepdims=True) / COUNT_OF_CODE[-1])
            codes = np.digitize(
                sums, (COUNT_OF_CODE[1:] + COUNT_OF_CODE[:-1]) / 2
            ).astype(np.uint8)
            states[:, bit_pos] = codes.view("<u2")[slots, 0]
        return rows.append_column(
            "states",
            arrays.binary_column(states.ravel(), 16 * np.arange(len(keys) + 1)),
        )

    slab_id = pmod(
        xxhash64(shiftright("key", 8)), lit(1 + num_distinct_grams // SLAB_GRAMS)
    )
    totals = (
        counts.groupBy("predictor", "key")
        .agg(F.sum("count").alias("count"))
        .withColumn("slab", slab_id)
    )
    schema = "predictor int, key long, count long, magnitude int, states binary"
    return totals.groupBy("predictor", "slab").applyInArrow(compute_slab_states, schema)


def _split_table_and_overflow(
    followers: DataFrame, contexts: ContextConfig
) -> tuple[Table, DataFrame | None]:
    """Split checkpointed successors into a table of the highest magnitudes that fit, and the overflow, if any."""
    remaining_capacity, table_df, overflow = (
        (1 << contexts.table_bits) // 8,
        followers,
        None,
    )
    for magnitude, size in sorted(
        followers.groupBy("magnitude").count().collect(), reverse=True
    ):
        remaining_capacity -= size
        if remaining_capacity < 0:
            in_table = col("magnitude") > magnitude
            table_df, overflow = followers.filter(in_table), followers.filter(~in_table)
            break
    per_order = (
        table_df.filter(col("predictor") == i).select("key", "states")
        for i in range(len(contexts.orders))
    )
    return [_sorted_states(order_df.toArrow()) for order_df in per_order], overflow


def _sorted_states(followers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = followers["key"].to_numpy().view(np.uint64)
    sort_idx = np.argsort(keys)
    states = arrays.to_byte_buffers(followers["states"].combine_chunks())[0]
    return keys[sort_idx], states.view("<u2").reshape(-1, 8)[sort_idx]


def _overflow_keys(
    grams: DataFrame, contexts: ContextConfig, table: Broadcast
) -> DataFrame:
    """Return (gram, predictor, key) for the grams' successors whose context is missing from the broadcast table."""

    def find_missing_keys(chunk: pa.RecordBatch) -> dict:
        chunk_grams = chunk["gram"].to_numpy()
        keys = contexts.keys(chunk_grams.view(np.uint64))
        predictors, idx = np.nonzero(
            [
                ~_has_context(known, queries)
                for (known, _), queries in zip(table.value, keys)
            ]
        )
        return {
            "gram": chunk_grams[idx],
            "predictor": predictors,
            "key": keys[predictors, idx].view(np.int64),
        }

    return map_chunks(
        grams.select("gram"), find_missing_keys, "gram long, predictor int, key long"
    )


def _map_streams(
    grams: DataFrame,
    contexts: ContextConfig,
    table: Broadcast,
    overflow: DataFrame | None,
    func: Callable[[pa.Table, Table, Table | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` on each stream of checkpointed distinct grams, with the table and its ``overflow`` matches."""

    def apply_without_overflow(rows: pa.Table) -> pa.Table:
        return func(rows, table.value, None)

    def apply_with_overflow(rows: pa.Table, joined: pa.Table) -> pa.Table:
        per_order = (
            joined.filter(joined["predictor"].to_numpy() == i)
            for i in range(len(contexts.orders))
        )
        return func(rows, table.value, list(map(_sorted_states, per_order)))

    num_streams = max(1, math.ceil(grams.count() / STREAM_GRAMS))
    stream_id = pmod(xxhash64(shiftleft("gram", 8)), lit(num_streams)).alias("stream")
    grouped_grams = grams.select("*", stream_id).groupBy("stream")
    if overflow is None:
        return grouped_grams.applyInArrow(apply_without_overflow, schema)
    # Deduplicate the lookup keys within each stream to avoid hot join keys.
    lookup_keys = (
        _overflow_keys(grams, contexts, table)
        .select(stream_id, "predictor", "key")
        .distinct()
    )
    matches = lookup_keys.join(overflow, ["predictor", "key"]).select(
        "stream", "predictor", "key", "states"
    )
    return grouped_grams.cogroup(matches.groupBy("stream")).applyInArrow(
        apply_with_overflow, schema
    )


def _train_mixer(
    grams: DataFrame,
    contexts: ContextConfig,
    table: Broadcast,
    overflow: DataFrame | None,
) -> np.ndarray:
    """Train one mixer per stream and average each parameter, weighted by how often each stream used it."""

    def train_stream(
        rows: pa.Table, broadcast_table: Table, joined: Table | None
    ) -> pa.Table:
        mixer = Mixer(len(contexts.orders))
        stream = rows["gram"].to_numpy().view(np.uint64)
        counts = rows["count"].to_numpy()
        # Visit contexts in pseudorandom order, keeping each one's successors together so their errors balance out.
        sort_idx = np.lexsort((stream, arrays.mix64(stream << 8)))
        for batch_idx in np.split(
            sort_idx, range(LEARNING_GRAMS, len(sort_idx), LEARNING_GRAMS)
        ):
            prefixes, bits = _expand_bits(_last_bytes(stream[batch_idx]))
            states = _lookup_states(
                contexts.keys(stream[batch_idx]), broadcast_table, joined
            )
            shift = 8 * bits.ravel()
            observed_count = states >> shift & 255
            states -= ((observed_count > 0) & (observed_count <= EXACT_COUNTS)) << shift
            mixer.learn(
                states, prefixes.ravel(), bits.ravel(), np.tile(counts[batch_idx], 8)
            )
        used_idx = np.flatnonzero(mixer.usage)
        return pa.table(
            {
                "at": used_idx,
                "value": mixer.parameters[used_idx],
                "usage": mixer.usage[used_idx],
            }
        )

    stream_params = _map_streams(
        grams,
        contexts,
        table,
        overflow,
        train_stream,
        "at long, value float, usage double",
    )
    means = (
        stream_params.groupBy("at")
        .agg(expr("sum(value * usage) / sum(usage) AS value"))
        .toArrow()
    )
    parameters = Mixer(len(contexts.orders)).parameters
    parameters[means["at"].to_numpy()] = means["value"].to_numpy()
    return parameters
