"""Results that must not depend on size or scale: rounding, permutations, small predictors beside huge ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abxray.functions.columns import percent_rounded
from abxray.operators.impute import impute_iterative
from abxray.sources.tables import SCHEMAS, SchemaError, read_table


@pytest.mark.parametrize("count, total", [(203, 400), (1003, 2000), (1, 3), (0, 7), (5, 2000), (15, 2000)])
def test_percentages_round_half_even_on_the_exact_value(spark, count, total):
    tenths, rest = divmod(count * 1000, total)
    tenths += 2 * rest > total or 2 * rest == total and tenths % 2
    assert spark.range(1).select(percent_rounded(F.lit(count), F.lit(total))).first()[0] == tenths / 10


def test_imputation_uses_a_small_predictor_beside_a_huge_one(spark):
    random = np.random.default_rng(5)
    small, huge = random.normal(7.4, 0.05, 400), random.normal(0, 1e4, 400)
    target = 3 * small
    rows = [(i, {"small": float(s), "huge": float(h), "target": None if i % 5 == 0 else float(t)})
            for i, (s, h, t) in enumerate(zip(small, huge, target, strict=True))]
    done = impute_iterative(spark.createDataFrame(rows, "hadm_id long, features map<string,double>")).collect()
    assert max(abs(r.features["target"] - target[r.hadm_id]) for r in done) < 0.05


def test_tables_without_their_row_id_are_rejected(spark, tmp_path):
    for name, column in (("microbiologyevents", "microevent_id"), ("prescriptions", "pharmacy_id")):
        spark.createDataFrame([], SCHEMAS[name]).drop(column).write.parquet(str(tmp_path / f"{name}.parquet"))
        with pytest.raises(SchemaError, match=column):
            read_table(spark, str(tmp_path), name)
