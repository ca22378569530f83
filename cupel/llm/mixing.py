"""Interleave sources at target weights with Pfair scheduling, using only built-in Spark functions.

The mixture is a sequence of slots, each holding one block of documents from one source. Block `j`
(zero-based) of a source with weight `w` has release time `floor(j / w)` and deadline
`ceil((j + 1) / w)` (Baruah et al., "Proportionate Progress", 1996). Each slot takes the released
block with the earliest deadline, so after any `t` slots, each source's block count differs from
`w * t` by less than one. Sizes, weights and the schedule are DataFrames, so there can be any number
of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cupel.llm.corpus import pack_rows, unpack_rows
from cupel.llm.deadlines import schedule_earliest_deadline_first
from cupel.session import shuffle_partitions
from cupel.sources.datasets import create_small_dataframe
from cupel.sources.scratch import materialize

Weights = Mapping[str | None, float] | DataFrame

# Sources with more epochs than this are replicated across multiple tasks.
_EPOCHS_PER_TASK = 64
# A named source's stream key is _NAMED plus its name. The rest share _OTHERS, which sorts last.
_NAMED, _OTHERS = "0", "1"


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Compute each `source`'s `weight` as its row count to the power of `exponent`.

    This upweights small sources. Null is treated as a regular source.
    """
    sources = docs.groupBy(col("source").cast("string").alias("source"))
    return materialize(
        sources.agg(F.pow(count("*"), float(exponent)).alias("weight")), "sources"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | str | None = None,
    total: int | None = None,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build a training order of `total` rows that maintains each `source`'s weight throughout.

    `weights` is a mapping, or a DataFrame with one (`source`, `weight`) row per source.
    The weight for `None` applies to all unlisted sources, including null, as a single group.
    Sources without a positive weight are excluded, and the weight of empty ones is redistributed.
    `total` defaults to the row count of the included sources.

    Each source is sampled in an order determined by `seed`. Rows beyond its quota are dropped, and
    a source with too few rows restarts with the next `epoch`. Duplicate rows are sampled
    separately. `text` is optional and only seeds the order. Deadline ties are broken by source
    name. Adds `position` (each of 0 to `total - 1` once), `epoch`, `target_weight`, and the
    `slot`, `release` and `deadline` of the row's block of `block_size` rows.

    To weight by tokens instead of rows, pass the token count as `size`; null or less than 1 counts
    as 1. `total` and `block_size` are then in tokens too, and `position` is the offset of the row's
    first token.
    """
    if block_size < 1:
        raise ValueError("Blocks need a row")
    weights = _build_stream_weights(docs.sparkSession, weights)
    hash_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    sort_key = shiftrightunsigned(xxhash64(lit(seed), *hash_columns), 1)
    units = lit(1) if size is None else greatest(size, lit(1)).cast("long")
    rows = pack_rows(
        docs, _stream_key().alias("stream"), sort_key.alias("lot"), units.alias("units")
    )
    stream = when(col("weight").isNull(), _OTHERS).otherwise(col("stream"))
    rows = (
        rows.join(weights, "stream", "left").withColumn("stream", stream).drop("weight")
    )

    rows, sizes = _assign_stream_offsets(
        rows.join(weights.filter("weight > 0"), "stream", "left_semi")
    )
    streams = _with_integer_shares(
        materialize(sizes.join(weights, "stream"), "streams")
    )
    total_shares, available_units = streams.agg(F.sum("share"), F.sum("size")).first()
    total_shares = f"CAST('{total_shares or 1}' AS DECIMAL(38, 0))"
    total = (available_units or 0) if total is None else total
    num_slots = -(-total // block_size)
    released_blocks = expr(
        f"({num_slots} * share + {total_shares} - 1) div {total_shares}"
    )
    streams = streams.withColumns(
        {"blocks": released_blocks, "quota": released_blocks * block_size}
    )

    blocks = _explode_blocks(streams, num_slots).selectExpr(
        "stream",
        "block",
        f"block * {total_shares} div share AS release",
        f"least((block + 1) * {total_shares} + share - 1, {2**63 - 1} * share) div share AS deadline",
    )
    target_weight = expr(f"double(share) / double({total_shares})").alias(
        "target_weight"
    )
    samples = (
        _repeat_to_quota(
            rows.join(
                streams.select("stream", "size", "quota", target_weight), "stream"
            ),
            streams,
        )
        .withColumn("block", expr(f"draw div {block_size}"))
        .join(
            materialize(
                schedule_earliest_deadline_first(blocks, num_slots), "schedule"
            ),
            ["stream", "block"],
        )
        .withColumn("position", expr(f"slot * {block_size} + draw % {block_size}"))
        .withColumn("epoch", expr("draw div size"))
        .filter(col("position") < total)
    )
    return unpack_rows(
        samples, "position", "epoch", "target_weight", "slot", "release", "deadline"
    )


def _stream_key() -> Column:
    return coalesce(concat(lit(_NAMED), col("source").cast("string")), lit(_OTHERS))


def _build_stream_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return one `weight` per `stream`."""
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_small_dataframe(spark, rows, "source string, weight double")
    weight = col("weight").cast("double")
    weights = materialize(weights, "weights")
    weights = weights.select(_stream_key().alias("stream"), weight.alias("weight"))
    is_valid = (count("*") == 1) & (count_if((weight >= 0) & (weight < math.inf)) == 1)
    if (
        not weights.groupBy("stream")
        .agg(is_valid.alias("valid"))
        .filter("NOT valid")
        .isEmpty()
    ):
        raise ValueError(
            "A source has one weight, which must be finite and not negative"
        )
    return weights


def _with_integer_shares(streams: DataFrame) -> DataFrame:
    """Scale `weight` to an integer `share`, so release times and deadlines use exact division.

    Scaling by a power of two preserves the ratios. The largest share has 62 bits, a double only 53.
    """
    shift = 62 - math.frexp(streams.agg(F.max("weight")).first()[0] or 1)[1]
    scaled = col("weight") * 2.0 ** (shift // 2) * 2.0 ** (shift - shift // 2)
    return streams.withColumn("share", ceil(scaled).cast("decimal(19, 0)"))


def _explode_blocks(streams: DataFrame, num_slots: int) -> DataFrame:
    """Explode each stream into one row per `block` below `blocks`, distributed in chunks."""
    chunk_start = col("first")
    num_blocks = col("blocks")
    chunk_size = math.isqrt(max(num_slots, 1))
    return (
        streams.filter(num_blocks > 0)
        .withColumn("first", explode(sequence(lit(0), num_blocks - 1, lit(chunk_size))))
        .repartition(shuffle_partitions(streams.sparkSession), "stream", "first")
        .withColumn(
            "block",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size, num_blocks) - 1)
            ),
        )
    )


def _assign_stream_offsets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their offset in the `stream` as `number`, and the size of each stream.

    The offset is the sum of the preceding `units`, ordered by the hash `lot`. The hash is uniform,
    so its leading bits split even the largest stream into equal ranges. Offsets are computed within
    each range, then shifted by the total size of the preceding ranges.
    """
    range_bits = (4 * shuffle_partitions(rows.sparkSession)).bit_length()
    rows = rows.withColumn("range", shiftright("lot", 63 - range_bits))

    def sum_preceding_units(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("units").over(window) - col("units")

    ranges = rows.groupBy("stream", "range").agg(F.sum("units").alias("units"))
    ranges = materialize(
        ranges.withColumn("earlier", sum_preceding_units("range", "stream")), "ranges"
    )
    sizes = ranges.groupBy("stream").agg(F.sum("units").alias("size"))
    rows = rows.withColumn("number", sum_preceding_units("lot", "stream", "range"))
    rows = rows.join(ranges.drop("units"), ["stream", "range"])
    return rows.withColumn("number", col("earlier") + col("number")), sizes


def _repeat_to_quota(rows: DataFrame, streams: DataFrame) -> DataFrame:
    """Repeat each row once per epoch while its `draw` (`number + epoch * size`) is below `quota`.

    To avoid skew, streams with many epochs are first split into chunks of epochs and repartitioned.
    """
    offset = col("number")
    size = col("size")
    quota = col("quota")
    rows = rows.filter(offset < quota)
    max_epochs = streams.agg(F.max(ceil(quota / size))).first()[0] or 0
    if max_epochs > _EPOCHS_PER_TASK:
        has_many_epochs = quota > size * _EPOCHS_PER_TASK
        chunk_size = size * math.isqrt(max_epochs)
        chunks = (
            rows.filter(has_many_epochs)
            .withColumn("number", explode(sequence(offset, quota - 1, chunk_size)))
            .withColumn("quota", least(quota, offset + chunk_size))
            .repartition(shuffle_partitions(rows.sparkSession), "stream", "number")
        )
        rows = rows.filter(~has_many_epochs).unionByName(chunks)
    return rows.withColumn("draw", explode(sequence(offset, quota - 1, size)))
