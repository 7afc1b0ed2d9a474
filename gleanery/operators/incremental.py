"""Find the rows to load incrementally. The stored data is the only record of progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on, find_unmatched
from gleanery.operators.rows import align_types
from gleanery.workspace import materialize, materialize_with_metrics

# Scopes are broadcast as 8-byte hashes, so this many take a few tens of megabytes.
MOST_BROADCAST_SCOPES = 1_000_000


def prune_to_incoming_scope(
    stored: DataFrame,
    incoming: DataFrame,
    scope: Sequence[str],
    finer: Sequence[str] = (),
) -> DataFrame:
    """Prune stored rows whose `scope` matches no incoming row, without shuffling `stored`.

    A range filter on the first scope column is pushed down to the scan, so a year or date there
    skips the rest of a long history. A broadcast semi join then filters on `scope` plus `finer` if
    the incoming rows have few enough distinct values, falling back to `scope` alone under the same
    limit.
    """
    period = F.col(scope[0])
    hash_exprs = {"_finer": F.xxhash64(*scope, *finer), "_scope": F.xxhash64(*scope)}
    # Equal values only have equal hashes if their types match.
    aligned = align_types(
        incoming, stored.select(*dict.fromkeys([*scope, *finer])).schema
    )
    scopes = aligned.withColumns(hash_exprs).select(period, *hash_exprs).distinct()
    metrics = F.min(period), F.max(period), F.count("*")
    scopes, (min_period, max_period, count) = materialize_with_metrics(scopes, *metrics)
    stored = stored.filter(period.between(min_period, max_period) | period.isNull())
    hash_col = "_finer"
    incoming_hashes = scopes.select("_finer")
    if count > MOST_BROADCAST_SCOPES:
        hash_col = "_scope"
        incoming_hashes = materialize(scopes.select("_scope").distinct())
        if incoming_hashes.count() > MOST_BROADCAST_SCOPES:
            return stored
    return stored.join(
        F.broadcast(incoming_hashes),
        hash_exprs[hash_col] == F.col(hash_col),
        "left_semi",
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the incoming rows that are not already stored, cast to the stored types.

    Rows are compared null-safely on all stored columns. Incoming duplicates are preserved, but one
    stored match removes them all. There is no key, so an updated value counts as a new row. Extra
    columns in `incoming` pass through; a missing stored column raises an error. With a `scope`,
    only stored rows whose hash matches an incoming row are shuffled, or for a very large batch
    those in its scopes; see `prune_to_incoming_scope`.
    """
    incoming = align_types(incoming, stored.schema)
    stored = align_types(stored, stored.schema)
    if scope:
        stored = prune_to_incoming_scope(stored, incoming, scope, finer=stored.columns)
    return find_unmatched(incoming, stored, stored.columns)


def keep_earliest_arrivals(
    rows: DataFrame, keys: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """For each key, keep all rows from the earliest batch, as ordered by `arrival_cols`.

    This is a single-pass equivalent of loading the batches one by one through `find_new_rows`.
    """
    earliest = rows.groupBy(*keys).agg(F.min(F.struct(*arrival_cols)).alias("_arrival"))
    return join_on(
        rows, earliest.select(*keys, "_arrival.*"), [*keys, *arrival_cols], "left_semi"
    )


def get_high_watermarks(
    stored: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return the maximum stored `period_col` for each key, as `watermark`."""
    return stored.groupBy(*keys).agg(F.max(period_col).alias("watermark"))


def filter_after_watermark(
    incoming: DataFrame, watermarks: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add each key's `watermark` and keep the rows after it, or all rows if the key has none."""
    watermark = F.col("watermark")
    joined = join_on(incoming, watermarks, keys, "left")
    return joined.filter(watermark.isNull() | (F.col(period_col) > watermark))
