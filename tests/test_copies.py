"""Copies without personal data: what they hide, and what still works on them."""

from __future__ import annotations

import hashlib
import hmac
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import marts, publishing, staging
from cardwatch.operators.pseudonyms import FREE_TEXT, PERSONAL, pseudonym, pseudonymized
from cardwatch.plans.copies import pseudonymized_dev_copy
from cardwatch.sources import tables
from cardwatch.sources.schemas import RAW


def test_pseudonyms_are_keyed_digests(spark):
    # All values are made up for the test.
    values = ["a", "A", "a ", "", None, "김하나", "x" * 5000]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    found = [r.p for r in df.select("i", pseudonym(F.col("v"), "email", "secret").alias("p")).orderBy("i").collect()]
    key = hmac.new(b"secret", b"email", hashlib.sha256).digest()
    assert found == [None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values]
    with pytest.raises(ValueError, match="secret"):
        pseudonymized(df, "")


def alerts(payments, holders) -> list[str]:
    fact = marts.fraud_alerts(staging.stage_transactions(payments), marts.user_dimension(staging.stage_users(holders)))
    return sorted(str(tuple(r)) for r in fact.drop("user_id").collect())


def test_copies_keep_rows_joins_and_alerts(spark, data_root):
    tables_dir, root = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="cardwatch-copies-")
    first = pseudonymized_dev_copy(spark, tables_dir, root, "one")
    again = pseudonymized_dev_copy(spark, tables_dir, root, "one")
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    copies = {name: publishing.read_served(spark, root, "dev", name) for name in RAW}
    for name, copy in copies.items():
        raw = tables.read_raw(spark, tables_dir, name)
        plain = [c for c in raw.columns if c not in (*PERSONAL, *FREE_TEXT)]
        assert copy.columns == raw.columns and copy.count() == raw.count()
        assert copy.select(plain).exceptAll(raw.select(plain)).count() == 0
        for c in set(PERSONAL) & set(raw.columns):
            assert copy.agg(F.count(c), F.count_distinct(c)).first() == raw.agg(F.count(c), F.count_distinct(c)).first()
            assert copy.join(raw.select(c).distinct(), c).count() == 0
    assert copies["fraud_reports"].where("note IS NOT NULL").count() == 0
    raw_payments, raw_holders = (tables.read_raw(spark, tables_dir, name) for name in ("card_payments", "card_holders"))
    assert alerts(copies["card_payments"], copies["card_holders"]) == alerts(raw_payments, raw_holders)
    other = pseudonymized_dev_copy(spark, tables_dir, root)
    assert other.join(first.select("card_number").distinct(), "card_number").count() == 0
