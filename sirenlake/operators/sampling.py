"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.operators.series import compute_block_offsets, with_running_total
from sirenlake.storage.scratch import materialize

_BLOCK_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows per stratum, rounded up, with ``stratum_size`` and ``weight``.

    Selects the rows with the lowest hashes of ``id_col``, which must be unique, so the sample is
    reproducible regardless of row order. Hashes are counted per block first, and only blocks that
    contribute to the sample are sorted.
    """
    stratum_size = F.col("overall")
    increment = F.lit(1)
    sample_size = F.ceil(stratum_size / one_in)
    hashed_df = (
        materialize(df)
        .withColumn("lot", F.xxhash64(F.lit(seed), id_col))
        .withColumn("block", F.shiftright("lot", 64 - _BLOCK_BITS))
    )
    offsets = materialize(
        compute_block_offsets(hashed_df, strata, "block", increment).where(
            F.col("before") < sample_size
        )
    )
    return (
        with_running_total(hashed_df, offsets, ["lot", id_col], increment, "place")
        .where(F.col("place") <= sample_size)
        .select(
            *df.columns,
            stratum_size.alias("stratum_size"),
            (stratum_size / sample_size).alias("weight")
        )
    )
