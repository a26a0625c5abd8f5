import math
import re
from collections import Counter
from itertools import accumulate, count
from statistics import mean, variance

import pytest
from pyspark.sql.functions import col, lit

from tallyglass.llm.mixing import (
    poisson_quantile,
    resample_documents,
    compute_sampling_rates,
)
from tests.building import collect_by_key, make_df, values
from tests.llm.corpus import make_documents_df, make_edge_case_rows

SOURCES = ["hot"] * 6000 + ["rare"] * 300 + [None] * 1200 + ["unwanted"] * 500
WEIGHTS = {"hot": 1, "rare": 2, None: 1, "absent": 5}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [(n, f"{n:05d}", None, source) for n, source in enumerate(SOURCES)]
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def reference_quantile(rate: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (r, p)
        for r in (1e-9, 0.3, 1.0, 7.5, 5000.0)
        for p in (1e-12, 0.2, 0.5, 0.9, 1 - 1e-7)
    ]
    cases_df = make_df(spark, "rate double, fraction double", [*cases, (0.0, 0.99)])
    quantiles_df = cases_df.select(
        poisson_quantile(col("rate"), col("fraction")).alias("n")
    )
    assert [n for (n,) in values(quantiles_df)] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_sampling_rates_scale_sources_to_target_weights(docs):
    assert collect_by_key(
        compute_sampling_rates(docs, WEIGHTS, epochs=1.5),
        "source",
        "size",
        "weight",
        "rate",
    ) == {
        "hot": (30_000, 0.25, 0.5),
        "rare": (1500, 0.5, 20),
        None: (6000, 0.25, 2.5),
        "unwanted": (2500, 0, 0),
    }
    rate_by_source = collect_by_key(compute_sampling_rates(docs), "source", "rate")
    assert rate_by_source["rare"] == pytest.approx(2 * rate_by_source[None])


def test_copy_counts_are_poisson_and_output_is_globally_shuffled(docs, written_plans):
    resampled_df = resample_documents(
        docs, compute_sampling_rates(docs, WEIGHTS, epochs=1.5)
    )
    rows = values(resampled_df, "shuffle_key", "document.doc_id", "copy")
    copies = Counter(doc_id for _, doc_id, _ in rows)
    assert {row[1:] for row in rows} == {
        (n, copy) for n in copies for copy in range(copies[n])
    }
    for source, rate in {"hot": 0.5, "rare": 20, None: 2.5, "unwanted": 0}.items():
        copy_counts = [
            copies[n] for n, doc_source in enumerate(SOURCES) if doc_source == source
        ]
        assert (mean(copy_counts), variance(copy_counts)) == (
            pytest.approx(rate, 0.06),
            pytest.approx(rate, 0.25),
        )
    assert rows == sorted(rows)
    assert mean(
        SOURCES[doc_id] == "rare" for _, doc_id, _ in rows[:1000]
    ) == pytest.approx(0.5, abs=0.06)
    assert not re.search(
        "Python|InArrow|Pandas|NestedLoop", written_plans(resampled_df)
    )


def test_resampling_depends_on_seed_but_not_partitioning(docs, configure):
    def collect_sample(df, seed: int) -> list:
        return values(
            resample_documents(df, compute_sampling_rates(df), seed=seed),
            "document.doc_id",
            "copy",
        )

    baseline = collect_sample(docs, 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_sample(docs.repartition(5), 0) == baseline != collect_sample(docs, 1)


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    for rows in (make_edge_case_rows(), []):
        docs = make_documents_df(spark, rows)
        rates_df = compute_sampling_rates(docs, exponent=1, epochs=12, size=lit(1))
        resampled_df = resample_documents(docs, rates_df).select("document.*")
        assert resampled_df.columns == docs.columns
        assert set(values(resampled_df, *docs.columns[:5])) == set(rows)


def test_source_without_text_gets_zero_weight(spark):
    rates_df = compute_sampling_rates(
        make_documents_df(spark, [(1, None, None, "a"), (2, "xy", None, "b")]),
        exponent=0,
    )
    assert collect_by_key(rates_df, "source", "weight", "rate") == {
        "a": (0, 0),
        "b": (1, 1),
    }
