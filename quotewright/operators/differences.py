"""The rows that were inserted, updated or deleted between two states of a keyed table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quotewright.functions.codes import normalize_code
from quotewright.operators.joins import exclude
from quotewright.operators.key_filter import KeyFilter


def differences(
    old: DataFrame, new: DataFrame, key: str, codes: Collection[str] = ()
) -> DataFrame:
    """One row per ``key`` that differs, with its ``op``, I, U or D, and its values in ``new``.

    Both tables have the same columns and unique, non-null keys. For an update, ``changed_columns``
    names what differs, sorted and joined by commas. Null equals only null, and the columns in
    ``codes`` do not differ by their spelling alone. The values of a deleted row are null.

    Each table is read twice: all rows meet as 128-bit digests, and only those that disagree there
    are shuffled whole and compared column by column.
    """
    compared = [name for name in new.columns if name != key]
    unequal = KeyFilter(_unequal_keys(old, new, key, compared))

    def differs(name: str) -> Column:
        value = normalize_code if name in codes else F.col
        return ~value(f"old.{name}").eqNullSafe(value(f"new.{name}"))

    sides = {"old": unequal.candidates(old), "new": unequal.candidates(new)}
    before, after = (
        rows.select(key, F.struct(*compared).alias(n)) for n, rows in sides.items()
    )
    changed = F.concat_ws(
        ",", *(F.when(differs(name), name) for name in sorted(compared))
    )
    return (
        before.join(after, key, "full")
        .withColumn("op", F.expr("if(old IS NULL, 'I', if(new IS NULL, 'D', 'U'))"))
        .withColumn("changed_columns", F.when(F.col("op") == "U", changed))
        .filter("changed_columns IS DISTINCT FROM ''")
        .select(key, "op", "changed_columns", "new.*")
    )


def apply_differences(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table that ``differences`` compared ``old`` with, up to the spelling of its codes."""
    untouched = exclude(old, changes.select(key))
    return untouched.unionByName(changes.filter("op <> 'D'").select(*old.columns))


def _unequal_keys(
    old: DataFrame, new: DataFrame, key: str, compared: list[str]
) -> DataFrame:
    """The keys that one table lacks, or whose values are not stored alike in both."""
    hashed, whole = [], []
    for before, after in zip(
        old.select(*compared).schema, new.select(*compared).schema
    ):
        value = F.col(after.name)
        # A hash skips nulls and ignores types. So nulls are marked, and nested values and those
        # of unlike types go whole.
        if before.dataType == after.dataType and isinstance(after.dataType, AtomicType):
            hashed += [value.isNull(), value]
        else:
            whole.append(value)
    digest = [F.xxhash64(F.lit(seed), *hashed) for seed in range(2)] + whole
    olds, news = (
        [f"_{side}_{n}" for n in range(len(digest))] for side in ("old", "new")
    )
    both = (
        old.select(key, *digest)
        .toDF(key, *olds)
        .join(new.select(key, *digest).toDF(key, *news), key, "full")
    )
    unequal = " OR ".join(f"{a} IS DISTINCT FROM {b}" for a, b in zip(olds, news))
    return both.filter(unequal).select(key)
