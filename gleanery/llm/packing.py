"""Pack tokenized documents into training sequences, splitting only those too long for one.

Pieces are hash-partitioned into groups, and each group is bin-packed with best-fit decreasing.
Nearly full bins are final. Underfilled bins become the items of the next round, which recurses
with fewer groups. Bin assignment uses only lengths, so it does not shuffle token data.
"""

from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays
from gleanery.llm.segments import ID_TYPE, SLICE_BYTES
from gleanery.llm.tasks import (
    add_text_metrics,
    quoted_col,
    select_id_and_text,
    repartition_small_corpus,
    broadcast_per_worker,
)
from gleanery.llm.word_tokenizer import WordTokenizer
from gleanery.workspace import materialize, stepwise

ITEMS_PER_GROUP = 8192
MIN_FILL_RATIO = 0.995


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result every `capacity` tokens.

    Each row has the document id, a zero-based `piece` index, `start` and `length` in tokens, and
    `ids` as little-endian uint32 values. Null or empty text yields only the end token. Duplicate
    rows are processed independently. Only the driver reads `tokenizer_path`. Raises ValueError if
    the tokenizer merges across word boundaries.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = broadcast_per_worker(
        docs.sparkSession, WordTokenizer(tokenizer_json)
    )

    def tokenize_and_split(texts: pa.Array):
        data, offsets = arrays.text_bytes(get_tokenizer().encode(texts))
        offsets //= ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
        bounds, piece_offsets = arrays.chunk_rows(
            offsets + np.arange(len(offsets)), capacity
        )
        packed = arrays.from_bytes(ids, bounds * ID_TYPE.itemsize, pa.large_binary())
        return [arrays.list_array(packed, piece_offsets)]

    texts = repartition_small_corpus(select_id_and_text(docs, id_col, text_col))
    tokenized = add_text_metrics(
        texts, F.col("text"), tokenize_and_split, "pieces array<binary>", SLICE_BYTES
    )
    return tokenized.select("id", F.posexplode("pieces").alias("piece", "ids")).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def best_fit(
    items: np.ndarray, lengths: np.ndarray, capacity: int
) -> dict[str, np.ndarray]:
    """Pack items into bins using best-fit decreasing.

    Returns each `item` with its `bin` (identified by the bin's first item), its `offset` in the
    bin, and the bin's final `fill`. Ties in length are broken by ascending item id.
    """
    order = np.lexsort((items, -lengths))
    items, lengths = items[order], lengths[order]
    open_bins, bins, offsets = [], [], []
    for i, length in enumerate(lengths.tolist()):
        best_idx = bisect_left(open_bins, (length, 0))
        remaining, bin_idx = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, i)
        )
        bins.append(bin_idx)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_idx))
    fills = np.bincount(bins, lengths).astype(np.int64)
    return {
        "item": items,
        "bin": items[bins],
        "offset": np.int64(offsets),
        "fill": fills[bins],
    }


@stepwise
def _assign_bins(
    items: DataFrame, count: int, capacity: int, group_items: int
) -> DataFrame:
    """Assign each item a final `bin` and `offset` by `length`. `count` is the number of items."""
    n_groups = max(1, -(-count // group_items))

    def pack_group(group):
        return pa.table(
            best_fit(group["item"].to_numpy(), group["length"].to_numpy(), capacity)
        )

    bucketed = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(count)), F.lit(n_groups))
    )
    schema = "item long, bin long, offset long, fill long"
    assigned = materialize(bucketed.groupBy("group").applyInArrow(pack_group, schema))
    if n_groups == 1:
        return assigned
    underfilled = assigned.filter("item = bin").filter(
        F.col("fill") < MIN_FILL_RATIO * capacity
    )
    underfilled = underfilled.select("item", F.col("fill").alias("length"))
    n_underfilled, min_length = underfilled.agg(F.count("*"), F.min("length")).first()
    if n_underfilled < 2 or n_underfilled == count or 2 * min_length > capacity:
        return assigned
    merged = _assign_bins(underfilled, n_underfilled, capacity, group_items)
    bin_mapping = merged.selectExpr(
        "item AS bin", "bin AS merged_bin", "offset AS shift"
    )
    return assigned.join(bin_mapping, "bin", "left").selectExpr(
        "item",
        "coalesce(merged_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_items: int = ITEMS_PER_GROUP
) -> DataFrame:
    """Pack rows into sequences by `length`, adding `sequence_id` and `offset` columns.

    Each sequence is filled contiguously from offset 0 and holds at most `capacity` tokens. A task
    packs about `group_items` rows at a time. Duplicate rows are packed independently. Both columns
    are null if `length` is null, less than 1 or greater than `capacity`.
    """
    item_col = max([*pieces.columns, "sequence_id"], key=len) + "_"
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.withColumn(item_col, F.monotonically_increasing_id())
    )
    items = indexed.filter(F.col("length").between(1, capacity))
    items = items.select(
        quoted_col(item_col).alias("item"), F.col("length").cast("long")
    )
    assigned = _assign_bins(items, items.count(), capacity, group_items)
    assigned = assigned.select(
        F.col("item").alias(item_col), F.col("bin").alias("sequence_id"), "offset"
    )
    return indexed.join(assigned, item_col, "left").drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and piece start `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    all_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.withColumns(
        {"ids": all_ids, "offsets": F.col("pieces.offset")}
    ).drop("pieces")
