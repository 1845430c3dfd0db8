"""Fuzzy matching using equi-joins on signatures instead of all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk.operators.joins import join_on, never_broadcast
from afterdesk.session import get_shuffle_partitions

# The deletion variant count grows polynomially with length, so longer strings match by segments.
_MAX_DELETION_TEXT_LENGTH = 32


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_on(left, never_broadcast(right), ["_signature"]).drop("_signature")


def _deletion_signatures(df: DataFrame, column: str, max_edits: int) -> DataFrame:
    """Hash each string's variants with up to ``max_edits`` deletions; near matches share one."""
    variant = F.col("_rest")
    delete_pos = F.col("_cut")
    variants = df.withColumns({"_rest": F.col(column), "_cut": F.lit(1)})
    for _ in range(max_edits):
        # Deleting at the position just past the end is a no-op.
        past_end = F.length(variant) + 1
        delete_positions = F.sequence(F.least(delete_pos, past_end), past_end)
        variants = variants.withColumn("_cut", F.explode(delete_positions))
        variants = variants.withColumn(
            "_rest", F.overlay(variant, F.lit(""), delete_pos, 1)
        )
    return variants.select(column, F.xxhash64(variant).alias("_signature"))


def _segment_signatures(
    df: DataFrame, column: str, max_edits: int, max_offset: int
) -> DataFrame:
    """Hash each string's ``max_edits + 1`` segments, at least one of which the edits leave intact.

    The probe side passes ``max_offset=max_edits`` to try every length of the other string and every
    shift of the segment.
    """
    offsets = F.sequence(F.lit(-max_offset), F.lit(max_offset))
    length = F.length(column) + F.col("_longer_by")
    segment_index = F.col("_part")
    start = F.floor(length * segment_index / (max_edits + 1)).cast("int")
    end = F.floor(length * (segment_index + 1) / (max_edits + 1)).cast("int")
    segment = F.substr(F.col(column), start + F.col("_shift") + 1, end - start)
    return (
        df.withColumn("_longer_by", F.explode(offsets))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("_shift", F.explode(offsets))
        .where(length > _MAX_DELETION_TEXT_LENGTH)
        .select(column, F.xxhash64(length, segment_index, segment).alias("_signature"))
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct pair of strings within ``max_distance`` edits, with its ``distance``.

    Each input must have a single string column, and the two column names must differ.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def build_signatures(df: DataFrame, column: str, max_offset: int) -> DataFrame:
        # The input is small but explodes into many rows, so its partitions must not be coalesced.
        distinct_df = df.dropna().distinct().repartition(num_partitions, column)
        short_df = distinct_df.where(
            F.length(column) <= _MAX_DELETION_TEXT_LENGTH + max_offset
        )
        long_df = distinct_df.where(
            F.length(column) > _MAX_DELETION_TEXT_LENGTH - max_offset
        )
        deletion_df = _deletion_signatures(short_df, column, max_distance)
        return deletion_df.unionByName(
            _segment_signatures(long_df, column, max_distance, max_offset)
        )

    candidates = _join_on_signature(
        build_signatures(left, left_col, max_distance),
        build_signatures(right, right_col, 0),
    )
    # A similar pair shares many signatures. Computing the distance on aggregated values stops the
    # optimizer from pushing it into the join, where it would be evaluated once per signature.
    distance = F.levenshtein(F.first(left_col), F.first(right_col)).alias("distance")
    pairs = candidates.groupBy(left_col, right_col).agg(distance)
    return pairs.where(F.col("distance") <= max_distance)


def id_typo_join(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, width: int
) -> DataFrame:
    """Join rows whose ids differ by one substituted digit or a transposition of adjacent digits.

    Ids are zero-padded to ``width`` digits; negative or longer ids never match. Two different ids
    share a signature only if they are such a pair, and then they share exactly one.
    """
    digits = F.col("_digits")
    positions = range(1, width + 1)
    masked = [F.overlay(digits, F.lit("_"), pos) for pos in positions]
    transposed = [
        F.overlay(digits, F.reverse(digits.substr(pos, 2)), pos)
        for pos in positions[:-1]
    ]

    def explode_signatures(
        df: DataFrame, id_col: str, signatures: list[Column]
    ) -> DataFrame:
        id_string = F.col(id_col).cast("string")
        return (
            df.where((F.col(id_col) >= 0) & (F.length(id_string) <= width))
            .withColumn("_digits", F.lpad(id_string, width, "0"))
            .withColumn("_signature", F.explode(F.array(*signatures)))
            .drop("_digits")
        )

    left_signatures = explode_signatures(left, left_id, [*masked, *transposed])
    right_signatures = explode_signatures(right, right_id, [*masked, digits])
    return _join_on_signature(left_signatures, right_signatures).where(
        F.col(left_id) != F.col(right_id)
    )
