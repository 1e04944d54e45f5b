"""The set-based apply against one-at-a-time application, on random change
lists. Results must not depend on row order or partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import rows
from rowtide.operators import apply as A

CLOCK = "2026-03-09 00:00:00"
STORED_AT = "2025-01-01 00:00:00"
CHANGE_SCHEMA = (
    "sample_id bigint, action string, first_name string, last_name string, info_id bigint, info string, "
    "ord bigint"
)


def sequential(stored, changes):
    """Apply changes one by one in order (the definition of the result)."""
    table = {k: dict(v) for k, v in stored.items()}
    for key, action, first, last, info_id, info, _ in sorted(changes, key=lambda c: c[6]):
        if action == "delete":
            table.pop(key, None)
            continue
        row = table.get(key)
        new = {"first_name": first, "last_name": last, "info_id": info_id, "info": info}
        if row is None:
            row = dict(new, updated_at="new")
        else:
            for c, v in new.items():
                if v is not None:
                    row[c] = v
            row["updated_at"] = "new"
        table[key] = row
    return table


def random_case(seed):
    rnd = random.Random(seed)
    keys = list(range(1, 6))
    # Made-up stored rows and changes, with NULLs, empty text and repeats.
    stored = {k: {"first_name": rnd.choice(["a", "", None]), "last_name": rnd.choice(["b", None]),
                  "info_id": rnd.choice([1, None]), "info": rnd.choice(["x", "null", None]),
                  "updated_at": "old"} for k in keys if rnd.random() < 0.6}
    changes = []
    for i in range(rnd.randint(0, 12)):
        k = rnd.choice(keys + [0])
        if rnd.random() < 0.3:
            changes.append((k, "delete", None, None, None, None, i))
        else:
            changes.append((k, "upsert", rnd.choice(["c", "", None]), rnd.choice(["d", None]),
                            rnd.choice([7, 0, None]), rnd.choice(["y", None]), i))
    return stored, changes


@pytest.mark.parametrize("seed", range(12))
def test_apply_equals_sequential(spark, seed):
    stored, changes = random_case(seed)
    target = spark.createDataFrame(
        [(k, v["first_name"], v["last_name"], v["info_id"], v["info"], None) for k, v in stored.items()],
        A.TARGET_SCHEMA,
    ).withColumn("updated_at", F.lit(STORED_AT).cast("timestamp"))
    shuffled = list(changes)
    random.Random(seed).shuffle(shuffled)
    ch = spark.createDataFrame(shuffled, CHANGE_SCHEMA).repartition(3)
    ch = ch.withColumn("change_ord", F.struct(F.col("ord").alias("o"))).drop("ord")
    got = rows(A.apply_changes(target, ch, CLOCK).withColumn(
        "updated_at", F.when(F.col("updated_at") == F.lit(CLOCK).cast("timestamp"), "new").otherwise("old")))
    want = sorted(((k, r["first_name"], r["last_name"], r["info_id"], r["info"], r["updated_at"])
                   for k, r in sequential(stored, changes).items()), key=repr)
    assert got == want
    small = rows(A.apply_net(target, A.per_key_changes(ch), CLOCK).withColumn(
        "updated_at", F.when(F.col("updated_at") == F.lit(CLOCK).cast("timestamp"), "new").otherwise("old")))
    assert small == want
